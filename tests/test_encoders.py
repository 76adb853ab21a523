import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from settlecast.errors import MalformedInputError
from settlecast.features.embeddings import TitleEncoder, embed_titles
from settlecast.features.tabular import Z_COLUMNS, TabularEncoder
from settlecast.features.transformers import CategoryCodes, ScalingParams, Scaler
from settlecast.plans import encode
from settlecast.plans.saved import load_splits
from settlecast.queries.inputs import title_embeddings
from settlecast.sources import raw
from settlecast.sources.tables import save_table
from tests.support import frame, read_raw_table

TRAJECTORY_SCHEMA = (
    "ticker string, split string, category string, market_duration_hours double, "
    "prices array<int>, cum_volumes array<long>"
)
TITLES = [
    "rain snow",
    "rain rain storm",
    "snow storm",
    "goal match",
    "match cup goal",
    "x",
    None,
]


def make_titles_df(spark, titles):
    rows = [(str(i), "train", title) for i, title in enumerate(titles)]
    return frame(spark, "ticker string, split string, title string", *rows)


def collect_matrix(df, column):
    return np.array(
        [values for _, values in sorted(df.select("ticker", column).collect())]
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    rows = [(1.0, 0.1, None), (5.0, 0.1, None), (None, 0.1, None)]
    train_df = frame(spark, "varied double, constant double, absent double", *rows)
    scaler = Scaler.fit(train_df, {name: col(name) for name in train_df.columns})
    assert scaler.scales == {
        "varied": (3.0, 2.0),
        "constant": (0.1, 1.0),
        "absent": ScalingParams(),
    }
    scaled_df = spark.range(1).select(
        *[scaler.z(name, lit(7.0)) for name in train_df.columns]
    )
    assert scaled_df.first() == (2.0, 6.9, None)


def test_category_codes_use_code_point_order_and_are_null_when_unseen(spark):
    names = ["Z", "a", "Ａ", "\U0001f3af"]
    codes = CategoryCodes.fit(frame(spark, "category string", *zip(names[::-1])))
    test_df = frame(spark, "category string", *zip([*names, "new"]))
    assert [code for (code,) in test_df.select(codes.code()).collect()] == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_tabular_scaler_fit_ignores_test_split(spark, saved):
    markets = load_splits(spark, saved.train, saved.test)
    inflated_volume = col("total_volume") * when(
        col("split") == "test", 1_000
    ).otherwise(1)
    modified_markets = markets.withColumn("total_volume", inflated_volume)
    assert TabularEncoder.fit(modified_markets) == TabularEncoder.fit(markets)


def test_save_and_verify_raises_when_reloaded_encoder_differs(
    spark, saved, tmp_path, monkeypatch
):
    markets = load_splits(spark, saved.train, saved.test)
    other_encoder = TabularEncoder.fit(markets.where("label = 1"))
    monkeypatch.setattr(TabularEncoder, "load", lambda *_: other_encoder)
    with pytest.raises(MalformedInputError, match="does not reproduce"):
        encode.save_and_verify(
            TabularEncoder.fit(markets), markets, Z_COLUMNS, tmp_path
        )


def test_sequence_features_require_complete_trajectory(spark, saved, tmp_path):
    save_table(
        spark.read.parquet(saved.trajectory).where("step_idx <> 70"), tmp_path / "steps"
    )
    with pytest.raises(MalformedInputError, match="incomplete trajectory"):
        encode.build_sequence_features(spark, tmp_path / "steps", tmp_path)


def test_title_encoder_tokenizes_greedily_and_averages_subword_vectors(spark):
    subword_vectors = {
        "[UNK]": [0.0, 1.0],
        "rain": [3.0, 0.0],
        "rainb": [-3.0, 0.0],
        "##s": [0.0, 4.0],
        "##bow": [1.0, 1.0],
        "a": [0.0, -2.0],
    }
    expected = {
        "RAINS!": [0.6, 0.8],
        "a rain, a": [0.6, -0.8],
        "rainbow": [0, 1],
        "s": [0, 1],
        "rain rainb": [0, 0],
        "?": [0, 0],
        None: [0, 0],
    }
    vocab_df = frame(
        spark, "piece string, vector array<double>", *subword_vectors.items()
    )
    embedded_df = embed_titles(
        make_titles_df(spark, expected), TitleEncoder.from_table(vocab_df)
    )
    np.testing.assert_allclose(
        collect_matrix(embedded_df, "title_embedding"), list(expected.values())
    )
    with pytest.raises(MalformedInputError, match="UNK"):
        TitleEncoder.from_table(vocab_df.where("piece != '[UNK]'"))


def test_rare_word_at_end_of_long_title_changes_embedding(spark, tiny):
    encoder = TitleEncoder.from_table(
        spark.createDataFrame(read_raw_table(tiny, raw.TITLE_ENCODER))
    )
    titles = ["will it rain " * 500 + word for word in ("quozzle", "vrindt")]
    first, second = collect_matrix(
        embed_titles(make_titles_df(spark, titles), encoder), "title_embedding"
    )
    assert not np.allclose(first, second)
