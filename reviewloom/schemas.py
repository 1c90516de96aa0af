"""Explicit input and output schemas. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Nested fields in the raw files (images, categories, details, ...) are stored as JSON strings.
RAW_REVIEW = _struct(
    rating=FloatType(),
    title=StringType(),
    text=StringType(),
    images=StringType(),
    asin=StringType(),
    parent_asin=StringType(),
    user_id=StringType(),
    timestamp=LongType(),
    helpful_vote=IntegerType(),
    verified_purchase=BooleanType(),
)

RAW_LISTING = _struct(
    main_category=StringType(),
    title=StringType(),
    average_rating=FloatType(),
    rating_number=IntegerType(),
    features=StringType(),
    description=StringType(),
    price=StringType(),
    images=StringType(),
    videos=StringType(),
    store=StringType(),
    categories=StringType(),
    details=StringType(),
    parent_asin=StringType(),
    bought_together=StringType(),
)

RAW_LINE = _struct(file_name=StringType(), line_no=LongType(), raw_line=StringType())

PAIR = _struct(
    instruction=StringType(),
    input=StringType(),
    output=StringType(),
    type=StringType(),
    skin_type=StringType(),
    problem=StringType(),
    budget=StringType(),
    product_id=StringType(),
    text=StringType(),
)

PAIR_LOCATION = _struct(folder=StringType(), file_name=StringType(), row_no=LongType())

STORED_PAIR = StructType(PAIR.fields + PAIR_LOCATION.fields)

TRAINING_TEXT = StructType([*PAIR_LOCATION.fields, PAIR["text"]])

TEMPLATE = _struct(
    template_id=LongType(),
    qa_type=StringType(),
    pair_field=StringType(),
    answer_class=StringType(),
    seq=IntegerType(),
    wording=StringType(),
)

TAG_PHRASE = _struct(
    phrase_id=LongType(),
    lexicon=StringType(),
    tag_label=StringType(),
    priority=IntegerType(),
    phrase=StringType(),
)

CONVERSATION_TURN = _struct(
    conv_id=LongType(), turn=LongType(), role=StringType(), text=StringType()
)

QUOTES = ArrayType(_struct(helpful_vote=IntegerType(), clean_text=StringType()))

PRODUCT_DOCUMENT = _struct(
    product_id=StringType(),
    title=StringType(),
    avg_rating=DoubleType(),
    review_count=LongType(),
    pos_quotes=QUOTES,
    neg_quotes=QUOTES,
)
