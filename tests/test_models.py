"""Test the models on holdout accuracy and against brute-force baselines. All constructed rows are synthetic."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.marts.sales import SalesStar
from tallyhouse.models import forecast, jobs, offers
from tallyhouse.statements import build_statement
from tests.samples import make_raw_rows
from tests.support import (
    assert_rows,
    create_in_memory_extract,
    query_source,
    to_row_multiset,
    write_extract,
)

MODEL_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == jobs.__name__
]
DECEMBER = date(2023, 12, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_customer_row(customer_id, income=None):
    return customer_id, "A", "B", "30", "MALE", "X", "Y", "2020-01-01", income, "1"


def query_purchases(source):
    return to_row_multiset(
        query_source(
            source,
            f"""select lower(customer_id) as customer, lower(product_id) as product, transaction_date < '{DECEMBER}'
            from ({build_statement("ods_to_warehouse")})
            where customer != 'unknown' and product != 'unknown' and transaction_date is not null""",
        )
    )


@pytest.mark.parametrize("model", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty_source, model):
    assert model(spark, empty_source).isEmpty()


def test_models_handle_minimal_training_data(spark, tmp_path):
    tables = {
        "raw_customers": make_raw_rows([make_customer_row("C1")]),
        "raw_products": make_raw_rows([("P1", "?", None, None, "1.00")]),
        "raw_transactions": make_raw_rows(
            [("T1", "C1", "P1", "1", "1.00", "2023-01-05")]
        ),
    }
    source = write_extract(tmp_path, tables)
    assert_rows(jobs.cluster_customers(spark, source), [(0,)], "segment")
    assert_rows(
        jobs.predict_customer_incomes(spark, source), [(1, "C1", None, False, None)]
    )
    assert_rows(
        jobs.predict_product_categories(spark, source),
        [(1, "P1", "GENERAL", False, None, None)],
    )
    ((held_out, probability),) = to_row_multiset(
        jobs.score_repeat_purchases(spark, source), "held_out", "probability"
    )
    assert probability == (None if held_out else 0)


def test_predictions_are_non_null_and_in_range_on_edge_cases(
    spark, cluster_like, awkward_source
):
    assert (
        to_pandas(jobs.predict_customer_incomes(spark, awkward_source))
        .predicted_income.between(0.009, 1e8)
        .all()
    )
    assert (
        to_pandas(jobs.predict_product_categories(spark, awkward_source))
        .confidence.between(0, 1)
        .all()
    )
    assert (
        to_pandas(jobs.score_repeat_purchases(spark, awkward_source))
        .probability.between(0, 1)
        .all()
    )
    assert (
        to_pandas(jobs.cluster_customers(spark, awkward_source))
        .segment.between(0, 4)
        .all()
    )


def test_customer_segments_have_low_within_cluster_variance(spark, medium_source):
    result = jobs.cluster_customers(spark, medium_source)
    rfm_columns = result.columns[:-1]
    assert to_row_multiset(result, *rfm_columns) == to_row_multiset(
        query_source(medium_source, build_statement("customer_rfm_scores")),
        *rfm_columns,
    )
    customers = to_pandas(result)
    features = np.log1p(customers[rfm_columns[1:]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= 0.35 * (features.values**2).sum()
    )


def test_category_holdout_accuracy_is_at_least_50_percent(spark, medium_source):
    products = to_pandas(jobs.predict_product_categories(spark, medium_source))
    labelled = products[products.category != "GENERAL"]
    held_out = products[products.held_out]
    assert (
        len(products)
        == query_source(medium_source, build_statement("ods_products")).num_rows
    )
    assert 0.12 < len(held_out) / len(labelled) < 0.28 and "GENERAL" not in set(
        held_out.category
    )
    assert (
        labelled.groupby(labelled.product_id.str.lower()).held_out.nunique().max() == 1
    )
    assert (held_out.predicted_category == held_out.category).mean() >= 0.5


def test_category_holdout_accuracy_is_at_least_80_percent_on_larger_dataset(
    spark, data_dir
):
    held_out = to_pandas(
        jobs.predict_product_categories(spark, str(data_dir / "sf0.1")).where(
            "held_out"
        )
    )
    assert (held_out.predicted_category == held_out.category).mean() >= 0.8


def test_income_model_beats_median_baseline_on_holdout(spark, medium_source):
    customers = (
        to_pandas(jobs.predict_customer_incomes(spark, medium_source))
        .dropna()
        .astype({"known_income": float})
    )
    held_out = customers[customers.held_out]
    train_median = customers[~customers.held_out].known_income.median()
    median_abs_error = (
        (held_out.predicted_income - held_out.known_income).abs().median()
    )
    assert (
        median_abs_error <= 0.8 * (held_out.known_income - train_median).abs().median()
    )


def test_repeat_purchase_model_meets_holdout_auc_threshold(spark, medium_source):
    result = jobs.score_repeat_purchases(spark, medium_source)
    labels_sql = f"""select customer_key, bool_or(transaction_date between '2023-10-01' and '2023-12-31') as again
        from ({build_statement("fact_sales")}) where customer_key is not null
        group by all having min(transaction_date) < '2023-10-01'"""
    assert to_row_multiset(result, "customer_key", "bought_again") == to_row_multiset(
        query_source(medium_source, labels_sql)
    )
    held_out = to_pandas(result.where("held_out"))
    positive_scores, negative_scores = (
        held_out.probability[held_out.bought_again == label].values
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("places_per_chunk", [offers.PLACES_PER_CHUNK, 3])
def test_recommendations_match_brute_force_top_10(
    spark, request, awkward_source, monkeypatch, places_per_chunk
):
    if places_per_chunk != offers.PLACES_PER_CHUNK:
        request.getfixturevalue("cluster_like")
    monkeypatch.setattr(offers, "PLACES_PER_CHUNK", places_per_chunk)
    product_rows = query_source(
        awkward_source, f"from ({build_statement('ods_products')}) order by id"
    ).to_pylist()
    category_by_product = {
        row["product_id"].lower(): row["category"] for row in product_rows
    }
    train_pairs = {
        (customer, product)
        for customer, product, is_train in query_purchases(awkward_source)
        if is_train
    }
    buyer_counts = Counter(product for _, product in train_pairs)
    category_totals = Counter(
        category_by_product[product] for _, product in train_pairs
    )
    prior = offers.PRIOR_PURCHASES
    expected = []
    for customer in {customer for customer, _ in train_pairs}:
        category_counts = Counter(
            category_by_product[product]
            for buyer, product in train_pairs
            if buyer == customer
        )
        scores = {
            product: n
            * (
                category_counts[category_by_product[product]]
                / category_totals[category_by_product[product]]
                + prior / len(train_pairs)
            )
            for product, n in buyer_counts.items()
            if (customer, product) not in train_pairs
        }
        top_products = sorted(
            scores,
            key=lambda product: (
                -scores[product] / (category_counts.total() + prior),
                product,
            ),
        )[:10]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    assert_rows(jobs.recommend_products(spark, awkward_source).drop("score"), expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_source):
    purchases = query_purchases(medium_source)
    train_pairs, test_pairs = (
        {
            (customer, product)
            for customer, product, is_train in purchases
            if is_train == split
        }
        for split in (True, False)
    )
    best_sellers = [
        product
        for product, _ in Counter(product for _, product in train_pairs).most_common()
    ]
    baseline_pairs = {
        (customer, product)
        for customer in {customer for customer, _ in train_pairs}
        for product in [
            product
            for product in best_sellers
            if (customer, product) not in train_pairs
        ][:10]
    }
    recommended_pairs = set(
        to_row_multiset(
            jobs.recommend_products(spark, medium_source), "customer_id", "product_id"
        )
    )
    assert len(
        {customer for customer, _ in recommended_pairs & test_pairs}
    ) > 1.2 * len({customer for customer, _ in baseline_pairs & test_pairs})


def test_forecast_learns_weekday_and_seasonal_effects_without_leakage(spark):
    def get_daily_sales(day):
        return (12 if day.weekday() > 4 else 4) * (2 if day.month == 12 else 1)

    def forecast_with_sales_until(last_day):
        days = [
            day
            for n in range(600)
            if (day := date(2022, 6, 1) + timedelta(n)) <= last_day
        ]
        sales = [
            (f"T{day}{n}", "C1", "P1", "1", "1.00", str(day))
            for day in days
            for n in range(get_daily_sales(day))
        ]
        products = [("P1", "Kite", "Toys", "Acme", "1.00")]
        extract = create_in_memory_extract(
            spark,
            {
                "raw_products": make_raw_rows(products),
                "raw_transactions": make_raw_rows(sales),
            },
        )
        return to_pandas(
            forecast.forecast_sales(SalesStar.of(extract), DECEMBER).orderBy(
                "sale_date"
            )
        )

    result = forecast_with_sales_until(date(2024, 1, 10))
    assert list(result.actual_sales) == [
        get_daily_sales(DECEMBER + timedelta(n)) for n in range(28)
    ]
    assert list(result.predicted_sales) == pytest.approx(
        list(result.actual_sales), rel=0.25
    )
    assert list(result.predicted_sales) == list(
        forecast_with_sales_until(date(2023, 11, 30)).predicted_sales
    )


def test_forecast_beats_trailing_28_day_mean(spark, data_dir):
    source = str(data_dir / "sf0.1")
    trailing_mean_sql = f"""select category, count(*) / 28 as mean from ({build_statement("ods_to_warehouse")})
        where transaction_date between date '{DECEMBER}' - 28 and date '{DECEMBER}' - 1 group by all"""
    means = query_source(source, trailing_mean_sql).to_pandas()
    daily_sales = (
        to_pandas(jobs.forecast_category_sales(spark, source))
        .merge(means, "left")
        .fillna(0)
    )
    assert (daily_sales.predicted_sales - daily_sales.actual_sales).abs().sum() < (
        daily_sales["mean"] - daily_sales.actual_sales
    ).abs().sum()


def test_forecast_excludes_facts_with_imputed_dates(spark, awkward_source):
    expected_sql = f"""with given as (
            select category, facts.transaction_date as day
            from ({build_statement("sourced_facts")}) facts join ({build_statement("dim_product")}) using (product_key)
            join raw_transactions raw using (id) where trim(raw.transaction_date, ' ') > '')
        select category, day, count(given.day) as sales
        from (select category, date '{DECEMBER}' + unnest(range(28))::integer as day
            from given group by category having min(given.day) < '{DECEMBER}')
        left join given using (category, day) group by all"""
    result = (
        jobs.forecast_category_sales(spark, awkward_source)
        .where("predicted_sales >= 0")
        .drop("predicted_sales")
    )
    assert to_row_multiset(result) == to_row_multiset(
        query_source(awkward_source, expected_sql)
    )


def test_flags_only_valid_sales_that_are_outliers_for_both_product_and_customer(
    spark, tmp_path
):
    def make_typical_sales(customer, product, quantity, count):
        prices = enumerate(f"{19 + n % 3}.00" for n in range(count))
        return [
            (
                f"{customer}{product}{n}",
                customer,
                product,
                quantity,
                price,
                "2023-01-05",
            )
            for n, price in prices
        ]

    injected_outliers = [
        ("DEAR", "C1", "P1", "1", "2000.00", "2023-01-05"),
        ("CHEAP", "c1", "p1", "1", "0.20", "2023-01-05"),
        ("MANY", "C1", "P1", "999", "20.00", "2023-01-05"),
        ("AUDITED", "C1", "P1", "1", "2000", "2023-01-05"),
        ("ORPHAN", "C9", "P1", "1", "2000.00", "2023-01-05"),
    ]
    bulk_customer_sales = make_typical_sales("C2", "P1", "200", count=10)
    bulk_product_sales = make_typical_sales("C1", "P2", "144", count=10)
    tables = {
        "raw_customers": make_raw_rows(
            [make_customer_row("C1"), make_customer_row("C2")]
        ),
        "raw_products": make_raw_rows(
            [(key, "Kite", "Toys", "Acme", "20.00") for key in ("P1", "P2")]
        ),
        "raw_transactions": make_raw_rows(
            make_typical_sales("C1", "P1", "1", count=200)
            + bulk_customer_sales
            + bulk_product_sales
            + injected_outliers
        ),
    }
    expected = [
        ("DEAR", "PRICE_TOO_HIGH"),
        ("CHEAP", "PRICE_TOO_LOW"),
        ("MANY", "QUANTITY_TOO_HIGH"),
    ]
    assert_rows(
        jobs.detect_transaction_anomalies(spark, write_extract(tmp_path, tables)),
        expected,
        "transaction_id",
        "reason",
    )


def test_detects_outliers_in_sparse_histories_without_false_positives(
    spark, cluster_like, tmp_path
):
    history_lengths = (1, 2, 5, 8, 9)
    prices = [
        (f"P{length}", "2000.00" if n == 0 else "20.00")
        for length in history_lengths
        for n in range(length)
    ]
    sales = [
        ("C0", product, "1", price)
        for product, price in prices + [("P0", "20.00")] * 99
    ]
    sales += [
        (f"C{length}", "P0", "200", "20.00")
        for length in (1, 7, 8)
        for _ in range(length)
    ]
    tables = {
        "raw_customers": make_raw_rows(
            [make_customer_row(f"C{length}") for length in (0, 1, 7, 8)]
        ),
        "raw_products": make_raw_rows(
            (f"P{n}", "Kite", "Toys", "Acme", "20" if n < 5 else None)
            for n in (0, *history_lengths)
        ),
        "raw_transactions": make_raw_rows(
            [(f"T{n}", *sale, "2023-01-05") for n, sale in enumerate(sales)]
        ),
    }
    expected = [
        ("C0", f"P{length}", "PRICE_TOO_HIGH", 20) for length in history_lengths
    ]
    expected += [("C1", "P0", "QUANTITY_TOO_HIGH", 20)]
    anomalies = jobs.detect_transaction_anomalies(
        spark, write_extract(tmp_path, tables)
    )
    assert_rows(
        anomalies, expected, "customer_id", "product_id", "reason", "usual_price"
    )
