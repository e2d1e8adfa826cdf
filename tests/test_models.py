"""Test the models against an exact NumPy reference solver and on held-out applications."""

from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from lendmart.catalog import CLICKSTREAM, CUSTOMER_SOURCES
from lendmart.cleaning import steps
from lendmart.cleaning.steps import clean_records
from lendmart.definitions import render_definition
from lendmart.jobs import get_package_jobs
from lendmart.models import queries
from lendmart.models.categories import PRIOR_ROWS, CategoryRates
from lendmart.models.forest import rank_features
from lendmart.models.scoring import Scorer
from lendmart.models.segments import segment_customers
from lendmart.models.training import TrainingSet
from lendmart.parallel import map_concurrently
from lendmart.sources.workspace import Scratch
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tests.faults import spy_row_counts
from tests.made_up import make_loan_rows, raw_rows, write_data_folder

KEY_COLUMNS = ["customer_id", "loan_start_date"]
CLICKSTREAM_FEATURES = [f"fe_{i}" for i in range(1, 21)]
TRAIN_FILTER = "loan_start_date < '2024-07-01'"


def build_reference_dataset(data_dir, loaded_before="9999-12-31"):
    conn = connect_duckdb(
        data_dir,
        lambda scan: f"SELECT * FROM {scan} WHERE load_date < '{loaded_before}'",
    )
    return conn.sql(render_definition("ml_ready_dataset")).df()


def select_finite_features(pdf):
    return (
        pdf.drop(columns="default_flag")
        .select_dtypes("number")
        .astype(float)
        .where(np.isfinite)
    )


@dataclass
class ReferenceLogisticRegression:
    """L2-regularised logistic regression, fitted with Newton's method."""

    means: pd.Series
    deviations: pd.Series
    weights: pd.Series | None = None

    @classmethod
    def fit(cls, pdf):
        model = cls(
            select_finite_features(pdf).mean(), select_finite_features(pdf).std(ddof=0)
        )
        design_matrix = model.inputs(pdf)
        x = design_matrix.to_numpy()
        y = pdf.default_flag.to_numpy()
        weights = np.zeros(x.shape[1])
        ridge = np.diag(0.01 * (design_matrix.columns != "intercept"))
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - y) / len(y) + ridge @ weights
            hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
            weights -= np.linalg.solve(hessian, gradient)
        model.weights = pd.Series(weights, design_matrix.columns)
        return model

    def inputs(self, pdf):
        standardised = (
            select_finite_features(pdf) - self.means
        ) / self.deviations.where(self.deviations > 0)
        return standardised.fillna(0).assign(intercept=1.0)

    def predict(self, pdf):
        return 1 / (1 + np.exp(-self.inputs(pdf) @ self.weights))


def auc(scores, labels):
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def brier(scores, labels):
    return ((scores - labels) ** 2).mean()


@pytest.fixture(scope="module", params=["medium_data", "dirty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(data_dir):
    return ReferenceLogisticRegression.fit(
        build_reference_dataset(data_dir).query(TRAIN_FILTER)
    )


@pytest.fixture(scope="module")
def later(data_dir):
    return build_reference_dataset(data_dir).query(f"not {TRAIN_FILTER}")


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Run the jobs that use the logistic model concurrently, reading the weights back from the saved model."""
    model_dir = tmp_path_factory.mktemp("model")
    jobs = {
        "weights": partial(queries.default_logistic_fit, target=str(model_dir)),
        "reasons": queries.default_score_reasons,
        "calibration": queries.default_model_calibration,
        "cutoffs": queries.approval_cutoffs,
        "fairness": queries.approval_fairness,
    }
    outputs = map_concurrently(
        spark, lambda job: job(spark, data_dir).toArrow().to_pandas(), jobs.values()
    )
    return dict(zip(jobs, outputs)) | {"weights": pd.read_parquet(model_dir)}


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic applicants who default if they are welders or have a high signal; other features are noise."""
    df = spark.range(2000).selectExpr(
        "string(id) AS customer_id",
        "date_add(DATE'2023-01-01', int(id % 730)) AS loan_start_date",
        "pmod(hash(id, 1), 100) AS signal",
        "if(id % 9 = 0, double('NaN'), pmod(hash(id, 2), 100)) AS noise",
        "double(NULL) AS void",
        "array('Cook', 'Welder', NULL)[pmod(hash(id, 3), 3)] AS occupation",
    )
    return TrainingSet.store(
        df.selectExpr(
            "*", "int(signal >= 80 OR occupation <=> 'Welder') AS default_flag"
        )
    )


def test_backtest_deduplicates_only_corrected_records_and_drops_text_columns(
    spark, tmp_path, monkeypatch
):
    early_load = {"load_date": date(2023, 12, 1)}
    snapshots = [
        {"customer_id": customer, "snapshot_date": "2023-01-01"} | early_load
        for customer in "abc"
    ]
    loans = [
        row | early_load
        for customer in "abc"
        for row in make_loan_rows(customer, customer, [0])
    ]
    loans.append(loans[0] | {"installment_num": "1", "load_date": date(2024, 5, 1)})
    input_dir = write_data_folder(
        tmp_path,
        {source.name: snapshots for source in CUSTOMER_SOURCES} | {"loans": loans},
    )
    row_counts = spy_row_counts(monkeypatch, steps, "latest_per_key")
    columns = set()
    of_stored = TrainingSet.of_stored
    monkeypatch.setattr(
        TrainingSet, "of_stored", lambda df: columns.update(df.columns) or of_stored(df)
    )
    report = sorted(queries.default_model_backtest(spark, input_dir).collect())
    assert [row.train_rows for row in report] == [3, 3, 2, 2]
    assert sum(row_counts) == 1 + 1 + 2 + 2 + 2
    assert "age" in columns and not {"occupation", "other_credit"} & columns


def test_saved_scorer_uses_categories_and_handles_unseen_values(
    spark, planted, tmp_path
):
    with Scratch(spark) as scratch:
        fitted = Scorer.fit(planted, scratch)
        fitted.save(spark, str(tmp_path))
        loaded = Scorer.load(spark, str(tmp_path))
        assert loaded.model == fitted.model
        assert_same_rows(loaded.categories.table, fitted.categories.table)

    applicants_df = spark.sql(
        "SELECT occupation AS customer_id, DATE'2025-01-01' AS loan_start_date, occupation, NULL AS signal,"
        " double('inf') AS noise, 1D AS void FROM VALUES ('Cook'), ('Astronaut'), ('Welder') AS t(occupation)"
    )
    ranked = (
        loaded.score(applicants_df, Scratch(spark))
        .sort("default_probability")
        .collect()
    )
    assert [row.customer_id for row in ranked] == ["Cook", "Astronaut", "Welder"]
    assert 0 < ranked[0].default_probability < 0.5 < ranked[2].default_probability < 1


def test_target_encoding_handles_high_cardinality_and_maps_unseen_category_to_zero(
    spark,
):
    df = spark.range(5001).selectExpr(
        "id AS customer_id",
        "NULL AS loan_start_date",
        "string(nullif(id, 0)) AS job",
        "id % 2 AS default_flag",
    )
    with Scratch(spark) as scratch:
        encoder = CategoryRates.fit(
            TrainingSet.of_stored(df.where("customer_id < 5000")), scratch
        )
        expected = [
            *((n, (n % 2 - 0.5) / (1 + PRIOR_ROWS)) for n in range(5000)),
            (5000, 0.0),
        ]
        assert_same_rows(
            encoder.encode(df, scratch).select("customer_id", "job"), expected
        )


def test_tuned_forest_ranks_all_features(spark, medium_data):
    ranking = sorted(queries.default_tree_importances(spark, medium_data).collect())
    assert [row.place for row in ranking] == list(range(1, 48)) and ranking[
        0
    ].validation_auc > 0.5
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_forest_finds_informative_features_and_best_depth(planted):
    ranking = sorted(rank_features(planted, depths=(0, 4)).collect())
    assert [row.feature_name for row in ranking] == [
        "occupation",
        "signal",
        "noise",
        "void",
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].max_depth == 4 and ranking[0].validation_auc > 0.98


def test_forest_skips_tuning_without_validation_data(planted):
    top_feature = min(
        rank_features(planted, depths=(4, 0), split_date=date(2030, 1, 1)).collect()
    )
    assert (
        top_feature.feature_name,
        top_feature.max_depth,
        top_feature.validation_auc,
    ) == ("occupation", 4, None)


def test_clustering_converges_and_is_no_worse_than_quantile_bins_of_any_feature(
    spark, medium_data, tmp_path
):
    members = (
        queries.clickstream_segments(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    activity = (
        connect_duckdb(medium_data).sql(render_definition("silver_clickstream")).df()
    )
    latest = (
        activity.query("snapshot_date <= '2025-03-31'")
        .sort_values("snapshot_date")
        .groupby("customer_id")
        .last()
    )
    assert sorted(members.index) == sorted(latest.index)

    members = members.loc[latest.index]
    points = latest[CLICKSTREAM_FEATURES].astype(float)
    centroids = points.groupby(members.segment_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path).set_index("segment_no").sort_index(), centroids
    )
    np.testing.assert_allclose(
        members.distance,
        distances[np.arange(len(points)), members.segment_no],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == members.segment_no).mean() >= 0.98
    for feature in CLICKSTREAM_FEATURES:
        bins = (points[feature].rank(method="first") - 1) * 6 // len(points)
        assert (members.distance**2).sum() <= (
            (points - points.groupby(bins).transform("mean")) ** 2
        ).sum().sum()


@pytest.mark.parametrize("points", [600, 6000])
def test_clustering_collinear_points_is_no_worse_than_equal_bins(spark, points):
    rows = [
        {"customer_id": str(n), "snapshot_date": "2024", "fe_1": n}
        for n in range(points)
    ]
    members = segment_customers(
        clean_records(raw_rows(spark, CLICKSTREAM, rows), CLICKSTREAM)
    ).members.collect()
    assert (
        sum(row.distance**2 for row in members)
        <= points * ((points // 6) ** 2 - 1) / 12
    )


@pytest.mark.parametrize("distinct_points", [1, 6])
def test_each_distinct_point_gets_own_segment_despite_many_duplicates(
    spark, distinct_points
):
    values = [*range(distinct_points), *[0] * 200]
    rows = [
        {"customer_id": str(n), "snapshot_date": "2024", "fe_1": value}
        for n, value in enumerate(values)
    ]
    members = segment_customers(
        clean_records(raw_rows(spark, CLICKSTREAM, rows), CLICKSTREAM)
    ).members.collect()
    assert {(row.segment_no, row.distance) for row in members} == {
        (i, 0) for i in range(distinct_points)
    }


def test_model_jobs_handle_empty_input(spark, empty_data):
    jobs = get_package_jobs("models")
    outputs = dict(
        zip(
            jobs,
            map_concurrently(
                spark, lambda job: collect_rows(job(spark, empty_data)), jobs.values()
            ),
        )
    )
    assert [row[1:] for row in outputs.pop("default_model_backtest")] == [
        (0, 0, 0, 0, None, None)
    ] * 4
    assert not any(outputs.values())
