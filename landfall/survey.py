"""Names and constants of the survey export and of the two target tables."""

from __future__ import annotations

# Answer columns of the response export, in the order the export writes them.
ANSWER_COLUMNS = [
    "MainBranch", "Employment", "RemoteWork", "LearnCode", "LearnCodeCoursesCert",
    "YearsCode", "YearsCodePro", "DevType", "OrgSize", "Country", "Currency",
    "CompTotal", "LanguageHaveWorkedWith", "LanguageWantToWorkWith",
    "DatabaseHaveWorkedWith", "DatabaseWantToWorkWith", "SOAccount", "SOComm",
    "Age", "Gender", "EdLevel", "ProfessionalTech", "WorkExp", "SurveyLength",
    "ConvertedCompYearly",
]

# Header of the response member: the respondent id, then the answers.
RESPONSE_HEADER = ["ResponseId"] + ANSWER_COLUMNS

# Columns of the response table after its serial key, in table order
# (demographics, programming experience, employment).
RESPONSE_TABLE_COLUMNS = [
    "Country", "Age", "Gender", "EdLevel",
    "YearsCode", "YearsCodePro", "LanguageHaveWorkedWith", "LanguageWantToWorkWith",
    "DatabaseHaveWorkedWith", "DatabaseWantToWorkWith", "LearnCodeCoursesCert",
    "ProfessionalTech", "SOAccount", "SOComm",
    "MainBranch", "Employment", "DevType", "WorkExp", "RemoteWork", "ConvertedCompYearly",
]

# Columns of the response table that hold ';'-separated lists of chosen items.
MULTI_SELECT_COLUMNS = [
    "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "DatabaseHaveWorkedWith",
    "DatabaseWantToWorkWith", "LearnCodeCoursesCert", "ProfessionalTech", "Employment", "DevType",
]

# Character limits of the response table's bounded columns; the rest are TEXT.
RESPONSE_COLUMN_LIMITS = {
    "Country": 100, "Age": 50, "Gender": 10, "EdLevel": 100, "YearsCode": 100,
    "YearsCodePro": 100, "SOAccount": 100, "SOComm": 100, "RemoteWork": 100,
    "ConvertedCompYearly": 100,
}

# Question ids left out of the question table.
EXCLUDED_QUESTION_IDS = ["QID16", "QID12", "QID190", "QID61", "QID91", "QID121", "QID295", "QID131"]

# Whole phrases that mark current or former developers in MainBranch.
DEVELOPER_PHRASES = ["I used to be a developer", "I am a developer"]

# Whole tokens of the Gender answer that the cohort keeps.
GENDER_TOKENS = ["Man", "Woman"]

# Columns of the question member and of the question table.
QUESTION_HEADER = ["qid", "qname", "question", "force_resp", "type", "selector"]
QUESTION_TABLE_COLUMNS = ["qname", "question"]
QUESTION_REQUIRED_COLUMNS = ["qid", "qname", "question"]

QUESTION_MEMBER = "survey_results_schema.csv"
RESPONSE_MEMBER = "survey_results_public.csv"

QUESTION_TABLE = "load_question_to_postgres"
RESPONSE_TABLE = "survey_responses"

# Archive names: data_<yyyyMMddHHmmss>.zip, stamped with the download time in UTC.
ARCHIVE_PREFIX = "data_"
ARCHIVE_SUFFIX = ".zip"
STAMP_PATTERN = "yyyyMMddHHmmss"

# Where the survey download lands by default.
DEFAULT_LANDING_DIR = "/data/survey_bucket"
