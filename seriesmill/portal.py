"""Constants for the statistics portal that the landed pages and downloads come from."""

ROOT_URL = "https://stats.example/categories/"

# Substrings that identify an href as a series link or a category link.
SERIES_PATH = "/series/"
CATEGORY_PATH = "/categories/"

# The value of the ``source`` column for all data ingested from the portal.
SOURCE_NAME = "PORTAL"

# Phrases that identify a page as an access-denied response.
ACCESS_DENIED_PHRASES = ("Access Denied", "You don't have permission to access")
