"""Schemas for the input and intermediate datasets."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


POINTER = struct(warc_filename=STRING, warc_record_offset=LONG, warc_record_length=LONG)

INDEX = struct(
    struct(
        url=STRING,
        url_surtkey=STRING,
        url_host_registered_domain=STRING,
        url_host_tld=STRING,
        crawl=STRING,
        timestamp=STRING,
        fetch_status=INT,
        content_mime_detected=STRING,
    ),
    POINTER,
)

# Numbers may be quoted or unquoted, so every field is read as a string and validated afterwards.
CDX = struct(
    url=STRING,
    filename=STRING,
    offset=STRING,
    length=STRING,
    timestamp=STRING,
    status=STRING,
)

PAGE_LABELS = struct(url=STRING, domain=STRING, tld=STRING, crawl=STRING)

OFFSETS = struct(struct(PAGE_LABELS, timestamp=STRING), POINTER)
INDEX_OFFSETS = struct(OFFSETS, content_mime_detected=STRING)
CDX_OFFSETS = struct(OFFSETS, status=STRING)

CURATED = struct(
    PAGE_LABELS,
    timestamp=STRING,
    status=INT,
    lang=STRING,
    title=STRING,
    text=STRING,
    outlinks=ArrayType(STRING),
    digest=STRING,
    warc_filename=STRING,
    offset=LONG,
    length=LONG,
    parse_errors=STRING,
)
RELABELLED = struct(CURATED, previous_lang=STRING)

VOCABULARY = struct(term_index=INT, term=STRING, occurrences=LONG, documents=LONG)
FEATURES = struct(PAGE_LABELS, features=VectorUDT())
WEIGHTED_FEATURES = struct(FEATURES, counts=VectorUDT())
DOC_TOPICS = struct(FEATURES, topicDistribution=VectorUDT())
MODEL_TOPICS = struct(
    topic=INT, termIndices=ArrayType(INT), termWeights=ArrayType(DOUBLE)
)

EDGES = struct(domain=STRING, dst_domain=STRING, weight=LONG)
HOST_EDGES = struct(host=STRING, dst_host=STRING, weight=LONG)

STOP_WORDS = struct(lang=STRING, word=STRING)
HOST_SUFFIXES = struct(suffix=STRING)
ARCHIVE_FILES = struct(warc_filename=STRING, content=BINARY)
RANGE_REPLIES = struct(
    POINTER, reply_id=LONG, attempt=INT, status=INT, content_range=STRING, body=BINARY
)
CDX_LINES = struct(line_id=LONG, line=STRING)
RAW_PAGES = struct(page_id=LONG, url=STRING, html=STRING)
TEXTS = struct(doc_id=LONG, text=STRING)
