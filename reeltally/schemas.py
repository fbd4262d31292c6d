"""Schemas for all inputs and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOLLARS = DecimalType(18, 0)
THEATERS = DecimalType(10, 0)
WHOLE_DECIMAL = DecimalType(38, 0)
RATING = DecimalType(3, 1)
SCORE = DecimalType(5, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(1).filter("false").selectExpr(*null_exprs)


# Inputs

CSV_FIELDS = build_schema(
    id=TEXT, report_date=TEXT, title=TEXT, revenue=TEXT, theaters=TEXT, distributor=TEXT
)
EXPORTED_MOVIES = build_schema(
    title=TEXT, imdb_id=TEXT, response=TEXT, loaded_at=TIMESTAMP
)
STAGE_FILES = build_schema(file_name=TEXT, etag=TEXT, uploaded_at=TIMESTAMP)
STAGE_RECORDS = build_schema(file_name=TEXT, record_no=LONG, record_text=TEXT)
SERVICE_REPLIES = build_schema(title=TEXT, from_run=INT, status=INT, body=TEXT)
REPLY_LOG = build_schema(
    call_id=LONG, run_id=LONG, called_at=TIMESTAMP, title=TEXT, status=INT, body=TEXT
)

# Bronze

BRONZE_REVENUE = build_schema(
    id=TEXT,
    report_date=DATE,
    title=TEXT,
    revenue=DOLLARS,
    theaters=THEATERS,
    distributor=TEXT,
    source_file=TEXT,
    loaded_at=TIMESTAMP,
)
BRONZE_MOVIES = build_schema(
    title=TEXT, imdb_id=TEXT, response=VariantType(), loaded_at=TIMESTAMP
)
LOAD_HISTORY = build_schema(
    file_name=TEXT, etag=TEXT, loaded_at=TIMESTAMP, size_and_time=TEXT
)
QUARANTINE = build_schema(
    source_file=TEXT,
    record=CSV_FIELDS,
    surplus=TEXT,
    bad_column=TEXT,
    bad_value=TEXT,
    loaded_at=TIMESTAMP,
)

# Silver

CLEAN_REVENUE = build_schema(
    id=TEXT,
    revenue_date=DATE,
    title=TEXT,
    title_jk=TEXT,
    revenue=DOLLARS,
    theaters=THEATERS,
    distributor=TEXT,
)
CLEAN_MOVIES = build_schema(
    title=TEXT,
    title_jk=TEXT,
    release_year=TEXT,
    rated=TEXT,
    released_date=DATE,
    runtime=TEXT,
    genre=TEXT,
    director=TEXT,
    writer=TEXT,
    actors=TEXT,
    plot=TEXT,
    language=TEXT,
    country=TEXT,
    awards=TEXT,
    poster_url=TEXT,
    metascore=WHOLE_DECIMAL,
    imdb_rating=RATING,
    imdb_votes=WHOLE_DECIMAL,
    imdb_id=TEXT,
    type=TEXT,
    dvd=TEXT,
    box_office_raw=TEXT,
    box_office=WHOLE_DECIMAL,
    production=TEXT,
    website=TEXT,
    api_response=TEXT,
)
CLEAN_RATINGS = build_schema(
    imdb_id=TEXT,
    title=TEXT,
    rating_source=TEXT,
    rating_value_raw=TEXT,
    rating_score_100=SCORE,
)
SILVER_REVENUE = build_schema(CLEAN_REVENUE, silver_loaded_at=TIMESTAMP)
SILVER_MOVIES = build_schema(CLEAN_MOVIES, silver_loaded_at=TIMESTAMP)
SILVER_RATINGS = build_schema(CLEAN_RATINGS, silver_loaded_at=TIMESTAMP)

# Gold

MOVIE_SCORES = build_schema(
    metascore=WHOLE_DECIMAL,
    imdb_rating=RATING,
    imdb_votes=WHOLE_DECIMAL,
    box_office=WHOLE_DECIMAL,
)
MOVIE_DESCRIPTION = build_schema(
    imdb_id=TEXT,
    title=TEXT,
    distributor=TEXT,
    release_year=TEXT,
    rated=TEXT,
    released_date=DATE,
    runtime=TEXT,
    genre=TEXT,
    director=TEXT,
    actors=TEXT,
    language=TEXT,
    country=TEXT,
)
MOVIE_ATTRIBUTES = build_schema(MOVIE_DESCRIPTION, MOVIE_SCORES)
DIM_MOVIE = build_schema(
    build_schema(movie_key=LONG),
    MOVIE_ATTRIBUTES,
    gold_loaded_at=TIMESTAMP,
    gold_updated_at=TIMESTAMP,
)
DIM_DATE = build_schema(
    date_key=INT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day_of_month=INT,
    day_of_week=INT,
    day_name=TEXT,
    week_of_year=INT,
)
FACT_REVENUE = build_schema(
    revenue_id=TEXT,
    date_key=INT,
    movie_key=LONG,
    revenue=DOLLARS,
    theaters=THEATERS,
    gold_loaded_at=TIMESTAMP,
)
RANKING = build_schema(
    revenue_rank=LONG,
    title=TEXT,
    release_year=TEXT,
    distributor=TEXT,
    genre=TEXT,
    director=TEXT,
    imdb_rating=RATING,
    total_revenue=WHOLE_DECIMAL,
    avg_daily_revenue=DOUBLE,
    best_daily_revenue=DOLLARS,
    days_in_data=LONG,
    avg_theaters=DOUBLE,
)
