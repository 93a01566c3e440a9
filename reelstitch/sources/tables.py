"""The standard input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Header fields of the metadata export.
METADATA_FIELDS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# Header fields of the ratings export, mapped to their target column names.
RATING_FIELDS = {
    "userId": "user_id",
    "movieId": "movie_id",
    "rating": "rating",
    "timestamp": "rated_epoch",
}

_METADATA_COLUMNS = ", ".join(
    f"{name} {'bigint' if name == 'id' else 'string'}" for name in METADATA_FIELDS
)

# The first three tables are a full snapshot; the rest hold incremental deliveries as raw file text.
SCHEMAS = {
    "scraped_films": "record_pos bigint, record_json string",
    "film_metadata": f"line_no bigint, {_METADATA_COLUMNS}",
    "film_ratings": (
        "user_id bigint, movie_id bigint, rating double, rated_epoch bigint, delivered_on date"
    ),
    "scrape_files": "file_no bigint, delivered_on date, file_text string",
    "metadata_lines": "line_no bigint, exported_at timestamp_ntz, csv_text string",
    "rating_lines": "line_no bigint, delivered_on date, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from a single file or a directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_few_files(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition `df` ahead of expensive parsing if it has fewer input files than cores.

    Input with many files or splits already has enough parallelism and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, unique_key) if needs_repartition else df
