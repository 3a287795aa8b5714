"""Sources: the landing area, survey archives and their CSV members."""
