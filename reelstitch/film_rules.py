"""Business rules for the film catalogue: key names, precedence and output columns."""

from datetime import date

# A page is classified as a film if it has a director and an IMDb link but no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Keys that hold a film's title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Synonyms for each canonical key, highest precedence first. The canonical key itself ranks last.
KEY_SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Columns of a cleaned scraped film, mapped to their canonical source keys.
SCRAPED_TEXT_COLUMNS = {
    "url": "url",
    "title": "title",
    "imdb_link": LINK_KEY,
    "language": "Language",
}
SCRAPED_PARSED_COLUMNS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
SCRAPED_LIST_COLUMNS = {
    "country": "Country",
    "production_companies": "Production company(s)",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}

# A match is invalid if the page date is after the first cutoff and the metadata date is before
# the second.
RECENT_PAGE_AFTER = date(1996, 1, 1)
OLD_METADATA_BEFORE = date(1965, 1, 1)

# Measures present in both sources, as (metadata column, scraped column) of a matched pair.
# The metadata value takes precedence unless it is 0, the export's sentinel for "unknown".
SHARED_MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# The columns of the published catalogue, in order.
CATALOG_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Ratings range from 0.5 to 5 stars in half-star steps.
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
