"""Explicit schemas for the raw exports and the output tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MARKETS = _build_schema(
    ticker=TEXT,
    event_ticker=TEXT,
    title=TEXT,
    status=TEXT,
    result=TEXT,
    volume=LONG,
    last_price=INT,
    created_time=TIME,
    open_time=TIME,
    close_time=TIME,
)

TRADES = _build_schema(
    trade_id=TEXT,
    ticker=TEXT,
    count=LONG,
    yes_price=INT,
    no_price=INT,
    taker_side=TEXT,
    created_time=TIME,
)

CATEGORY_RULES = _build_schema(
    priority=LONG, prefix=TEXT, group_label=TEXT, topic=TEXT, subtopic=TEXT
)

MARKET_UPDATES = StructType([*_build_schema(update_id=LONG, fetched_at=TIME), *MARKETS])

FORECASTS = _build_schema(ticker=TEXT, model=TEXT, prob=DOUBLE)

SECOND_VENUE_MARKETS = _build_schema(
    market_id=LONG,
    slug=TEXT,
    question=TEXT,
    winner=TEXT,
    shares_traded=LONG,
    start_date=TEXT,
    end_date=TEXT,
)

SECOND_VENUE_FILLS = _build_schema(
    fill_id=LONG,
    market_id=LONG,
    outcome=TEXT,
    side=TEXT,
    price_mills=INT,
    shares=LONG,
    epoch_seconds=LONG,
)

MODEL_WEIGHTS = _build_schema(
    tensor=TEXT, n_rows=INT, n_cols=INT, cells=ArrayType(DOUBLE)
)

TREE_NODE = _build_schema(
    feature=TEXT, threshold=DOUBLE, below=INT, above=INT, missing=INT, leaf=DOUBLE
)

MODEL_TREES = _build_schema(tree_id=LONG, nodes=ArrayType(TREE_NODE))

TITLE_ENCODER = _build_schema(piece_id=LONG, piece=TEXT, vector=ArrayType(DOUBLE))

SUMMARY = _build_schema(
    ticker=TEXT,
    title=TEXT,
    label=INT,
    close_time=TIME,
    open_time=TIME,
    last_yes_price=INT,
    avg_yes_price=DOUBLE,
    price_std=DOUBLE,
    price_slope=DOUBLE,
    total_volume=LONG,
    trade_count=LONG,
    taker_yes_ratio=DOUBLE,
    market_duration_hours=DOUBLE,
    category=TEXT,
)

TRAJECTORY = _build_schema(
    ticker=TEXT,
    title=TEXT,
    label=INT,
    step_idx=INT,
    grid_time=TIME,
    yes_price=INT,
    cum_volume=LONG,
    market_duration_hours=DOUBLE,
    category=TEXT,
)

LIVE_STEPS = _build_schema(
    ticker=TEXT, step_idx=INT, grid_time=TIME, yes_price=INT, cum_volume=LONG
)

OVERLAY = _build_schema(
    venue=TEXT,
    ticker=TEXT,
    last_trade_time=TIME,
    last_yes_price=INT,
    total_volume=LONG,
    trade_count=LONG,
    model_prob=DOUBLE,
    delta=DOUBLE,
    contributions=ArrayType(DOUBLE),
)

SCOREBOARD = _build_schema(
    model=TEXT, n=LONG, tn=LONG, fp=LONG, fn=LONG, tp=LONG, accuracy=DOUBLE
)

TRANSFORMER_STATE = _build_schema(
    transformer=TEXT, item=TEXT, center=DOUBLE, spread=DOUBLE, code=INT
)

TITLE_VOCABULARY = _build_schema(
    term=TEXT, term_idx=INT, term_count=LONG, doc_count=LONG, idf=DOUBLE
)
