"""Table targets for the question and response loads."""
