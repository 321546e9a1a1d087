"""Test that splits, folds and samples have exact sizes and depend only on IDs, and encoders fit on train rows only."""

from collections import Counter

import numpy as np
import pytest

from dealsieve.features import DEFAULTS
from dealsieve.operators.encoding import Encoder, impute_with_defaults
from dealsieve.operators.splits import fold_number, with_split
from dealsieve.plans import preparation
from dealsieve.session import create_local_dataframe
from dealsieve.sources.tables import read_table
from tests.brute_force import FeatureEncoder
from tests.helpers import assert_same_rows, read_rows, collect_rows, write_table


def read_labelled_rows(data_dir):
    return {
        row["startup_id"]: row
        for row in read_rows(data_dir, "startups")
        if row["high_traction"] in (0, 1)
    }


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (3, 4), (10, 7), (13, 14), (3000, 1003)]
)
def test_split_and_fold_sizes_are_exact(spark, sizes):
    labels = [0] * sizes[0] + [1] * sizes[1] + [-1, None]
    df = create_local_dataframe(
        spark, enumerate(labels), "id bigint, high_traction int"
    )
    assignments = (
        with_split(df, "id").withColumn("fold", fold_number(df, "id")).collect()
    )
    labelled_rows = [row for row in assignments if row.high_traction in (0, 1)]

    assert {
        (row.split, row.fold) for row in assignments if row.high_traction not in (0, 1)
    } == {(None, None)}
    for label, n in enumerate(sizes):
        n_holdout = (15 * n + 50) // 100
        split_counts = Counter(
            row.split for row in labelled_rows if row.high_traction == label
        )
        assert split_counts == Counter(
            train=n - 2 * n_holdout, val=n_holdout, test=n_holdout
        )
    for classes in ((0,), (1,), (0, 1)):
        fold_counts = Counter(
            row.fold for row in labelled_rows if row.high_traction in classes
        )
        assert set(fold_counts) <= set(range(5))
        assert np.ptp([fold_counts[fold] for fold in range(5)]) <= 1


def test_split_requires_nonzero_train_percentage(spark):
    with pytest.raises(ValueError, match="leave rows"):
        with_split(
            create_local_dataframe(spark, [], "id bigint, high_traction int"),
            "id",
            val_pct=50,
            test_pct=50,
        )


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.seeded_sample,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, small_dir, tmp_path, job
):
    reversed_rows = read_rows(small_dir, "startups")[::-1]
    for part in range(3):
        write_table(tmp_path, "startups", reversed_rows[part::3], part)
    assert_same_rows(
        collect_rows(job(spark, tmp_path)), collect_rows(job(spark, small_dir))
    )


def test_splits_folds_and_ids_are_uncorrelated(spark, sample_dir):
    splits_df = preparation.stratified_split(spark, sample_dir)
    rows = splits_df.join(
        preparation.stratified_folds(spark, sample_dir), "startup_id"
    ).collect()
    observations = [[row.startup_id, row.split == "train", row.fold] for row in rows]
    assert np.abs(np.corrcoef(observations, rowvar=False) - np.eye(3)).max() < 0.05


def test_sample_returns_distinct_unchanged_rows_and_varies_by_seed(spark, awkward_dir):
    startups = {row["startup_id"]: row for row in read_rows(awkward_dir, "startups")}
    sample = collect_rows(preparation.seeded_sample(spark, awkward_dir))
    sampled_ids = {row["startup_id"] for row in sample}

    assert sorted(row.pop("draw_number") for row in sample) == list(range(1, 101))
    assert_same_rows(sample, [startups[key] for key in sampled_ids])
    assert {
        row.startup_id
        for row in preparation.seeded_sample(spark, awkward_dir, seed=1).collect()
    } != sampled_ids
    assert preparation.seeded_sample(spark, awkward_dir, size=5000).count() == len(
        startups
    )


def test_split_report_matches_written_splits(spark, awkward_dir, tmp_path):
    report = collect_rows(preparation.split_report(spark, awkward_dir, tmp_path))
    written_rows = read_rows(tmp_path, "startup_splits")
    for summary in report:
        labels = [
            row["high_traction"]
            for row in written_rows
            if row["split"] == summary["split"]
        ]
        expected = [
            summary["split"],
            len(labels),
            sum(labels),
            len(labels) / len(written_rows),
            np.mean(labels),
        ]
        assert list(summary.values()) == pytest.approx(expected)
    for row in written_rows:
        del row["split"]
    assert_same_rows(written_rows, list(read_labelled_rows(awkward_dir).values()))


def test_split_report_lists_empty_splits(spark, empty_dir):
    report = preparation.split_report(spark, empty_dir).collect()
    assert [tuple(row) for row in report] == [
        (split, 0, 0, None, None) for split in ("train", "val", "test")
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_training_matrix_uses_only_train_split_statistics(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    startups = read_labelled_rows(data_dir)
    matrix = collect_rows(
        preparation.prepare_training_matrix(spark, data_dir, tmp_path)
    )
    splits = {
        row.startup_id: row.split
        for row in preparation.stratified_split(spark, data_dir).collect()
    }
    train_rows = [row for key, row in startups.items() if splits[key] == "train"]
    reference_encoder = FeatureEncoder(train_rows)
    class_counts = Counter(row["high_traction"] for row in train_rows)

    expected = [
        {
            "startup_id": key,
            "high_traction": row["high_traction"],
            "split": splits[key],
            "inputs": reference_encoder.inputs(row),
            "class_weight": (
                len(train_rows) / (2 * class_counts[row["high_traction"]])
                if splits[key] == "train"
                else None
            ),
        }
        for key, row in startups.items()
    ]
    assert_same_rows(matrix, expected)
    saved_encoder = Encoder.from_tables(
        *(
            spark.read.parquet(f"{tmp_path}/{name}.parquet")
            for name in ("medians", "layout")
        )
    )
    assert (
        saved_encoder.describe(range(saved_encoder.n_inputs))["input_name"].to_pylist()
        == reference_encoder.names
    )
    assert {
        name: median.value or 0 for name, median in saved_encoder.medians.items()
    } == reference_encoder.medians


def test_encoder_handles_high_cardinality_categories(spark, tmp_path):
    write_table(
        tmp_path,
        "startups",
        ({"startup_id": i, "sector": f"free text {i:04d}"} for i in range(2000)),
    )
    startups_df = read_table(spark, tmp_path, "startups")
    encoded_df = Encoder.fit(startups_df).encode(startups_df)
    offsets_df = encoded_df.selectExpr(
        "array_position(inputs, 1D) - startup_id", "size(inputs)"
    ).distinct()
    assert [tuple(row) for row in offsets_df.collect()] == [(18, 2017)]


def test_missing_feature_columns_are_imputed_with_defaults(spark):
    imputed_row = impute_with_defaults(
        create_local_dataframe(spark, [("", 7.8)], "sector string, team_size double")
    ).first()
    assert imputed_row.asDict() == DEFAULTS | {"sector": "", "team_size": 7}
