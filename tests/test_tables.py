"""Product, grid, equation, store and translation jobs against DuckDB and edge rows."""

from __future__ import annotations

import json
import math

import pytest

from support import assert_close_rows, duck, duck_rows, rows_of
from ledgerlake import jobs
from ledgerlake.plans import equations, grid, products, store, translation


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql,ordered", [
    (jobs.product_sort_by_price, products.PRODUCT_SORT_BY_PRICE_SQL, True),
    (jobs.product_listing_text, products.PRODUCT_LISTING_TEXT_SQL, False),
    (jobs.append_product_records, products.APPEND_PRODUCT_RECORDS_SQL, False),
    (jobs.update_product_field, products.UPDATE_PRODUCT_FIELD_SQL, False),
    (jobs.column_means_grid, grid.COLUMN_MEANS_GRID_SQL, False),
    (jobs.fill_mean_grid, grid.FILL_MEAN_GRID_SQL, False),
    (jobs.drop_empty_grid_rows, grid.DROP_EMPTY_GRID_ROWS_SQL, False),
    (jobs.solve_linear_equations, equations.SOLVE_LINEAR_EQUATIONS_SQL, False),
    (jobs.top_customers, store.TOP_CUSTOMERS_SQL, True),
    (jobs.customer_totals, store.CUSTOMER_TOTALS_SQL, False),
    (jobs.invoice_total_reconciliation, store.INVOICE_TOTAL_RECONCILIATION_SQL, False),
    (jobs.customer_spend_from_lines, store.CUSTOMER_SPEND_FROM_LINES_SQL, False),
    (jobs.store_sql_query, store.COUNTRY_SPEND_DUCKDB_SQL, True),
    (jobs.translation_request_check, translation.TRANSLATION_REQUEST_CHECK_SQL, False),
    (jobs.distinct_translation_requests, translation.DISTINCT_TRANSLATION_REQUESTS_SQL, False),
    (jobs.translation_outcomes, translation.TRANSLATION_OUTCOMES_SQL, False),
    (jobs.translation_retry_queue, translation.TRANSLATION_RETRY_QUEUE_SQL, False),
])
def test_jobs_match_reference_sql(spark, folder, con, job, sql, ordered):
    assert_close_rows(rows_of(job(spark, folder)), duck_rows(con, sql), ordered=ordered, rel=1e-7)


def test_request_bodies_parse_to_the_same_json(spark, folder, con):
    got = {r[0]: json.loads(r[1]) for r in jobs.translation_request_bodies(spark, folder).collect()}
    want = {r[0]: json.loads(r[1])
            for r in con.execute(translation.TRANSLATION_REQUEST_BODIES_SQL).fetchall()}
    assert got == want


def test_reply_content_agrees_with_python_json(spark, folder, con):
    replies = con.execute("SELECT reply_id, body, error FROM translation_replies").fetchall()
    want = {}
    for reply_id, body, _ in replies:
        content = None
        try:
            doc = json.loads(body) if body is not None else None
            if isinstance(doc, dict):
                value = doc["choices"][0]["message"]["content"]
                content = value if isinstance(value, str) else None
        except (ValueError, KeyError, IndexError, TypeError):
            content = None
        want[reply_id] = content
    got = {r[0]: r for r in jobs.translation_reply_content(spark, folder).collect()}
    assert {k: v[2] for k, v in got.items()} == want
    for reply_id, _, error in replies:
        row = got[reply_id]
        assert (row[3] is None) == (row[2] is not None)
        if row[2] is None and error is not None:
            assert error in row[3]


def test_product_sort_keeps_insertion_order_among_ties(spark):
    df = spark.createDataFrame(
        [(0, 1, "A", 1, 5), (1, 1, "B", 1, 5), (2, 1, "C", 1, 9), (3, 1, "D", 1, None)],
        "seq bigint, id bigint, name string, quantity bigint, price bigint")
    got = [(r.name, r.position) for r in products.sort_by_price(df.repartition(3)).collect()]
    assert got == [("C", 1), ("A", 2), ("B", 3), ("D", 4)]


def test_listing_line_keeps_names_and_writes_none(spark, tmp_path):
    # Made-up product names with a tab, a line break and decomposed accents.
    df = spark.createDataFrame(
        [(0, 41, "Green tea", 12, 7), (1, None, "Cà\tphê\nsữa", None, 5),
         (2, 3, None, 1, None)],
        "seq bigint, id bigint, name string, quantity bigint, price bigint")
    lines = dict(rows_of(products.write_listing(df, str(tmp_path / "listing"))))
    assert lines[0] == "41\tGreen tea\t12\t7"
    assert lines[1] == "None\tCà\tphê\nsữa\tNone\t5"
    assert lines[2] == "3\tNone\t1\tNone"


def test_update_name_null_id_never_matches(spark):
    df = spark.createDataFrame([(0, None, "x", 1, 1), (1, 7, "y", 1, 1)],
                               "seq bigint, id bigint, name string, quantity bigint, price bigint")
    assert [r.name for r in products.update_name(df, 7, None).collect()] == ["x", None]
    with pytest.raises(TypeError):
        products.update_name(df, "7")


def test_fill_mean_fixture_matrix(spark):
    nan = float("nan")
    rows = [(0, 10.0, nan, 8.0), (1, nan, -2.0, None), (2, None, nan, nan), (3, 20.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id bigint, c0 double, c1 double, c2 double")
    names = ["c0", "c1", "c2"]
    assert rows_of(grid.column_means(df, names)) == [(15.0, 1.0, 4.5)]
    filled = {r[0]: r[1:] for r in rows_of(grid.fill_mean(df, names))}
    assert filled == {0: (10.0, 1.0, 8.0), 1: (15.0, -2.0, 4.5), 2: (15.0, 1.0, 4.5), 3: (20.0, 4.0, 1.0)}
    assert [r[0] for r in rows_of(grid.drop_all_missing(df, names))] == [0, 1, 3]


def test_fill_mean_keeps_column_means(spark, odd):
    df = spark.read.parquet(f"{odd}/number_grid.parquet")
    before = rows_of(grid.column_means(df))[0]
    after = rows_of(grid.column_means(grid.fill_mean(df)))[0]
    for x, y in zip(before, after):
        assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9)


def test_solver_cases(spark):
    rows = [(1, 0.0, 0.0), (2, 0.0, 5.0), (3, 2.0, -4.0), (4, -0.0, 0.0), (5, 3.0, 0.0),
            (6, None, 1.0), (7, float("nan"), 1.0), (8, 1e-300, 1e300)]
    df = spark.createDataFrame(rows, "eq_id bigint, a double, b double")
    got = {r[0]: (r[1], r[2]) for r in equations.solve_linear(df).collect()}
    assert got[1] == ("infinite", None) and got[2] == ("none", None)
    assert got[3] == ("unique", 2.0) and got[4] == ("infinite", None)
    assert got[5][1] == 0.0 and math.copysign(1.0, got[5][1]) == 1.0
    assert got[6] == (None, None) and got[7] == (None, None)
    assert got[8][0] == "unique" and got[8][1] == -math.inf


def test_top_customers_limits(spark, sf001):
    assert jobs.top_customers(spark, sf001, 0).count() == 0
    everyone = jobs.top_customers(spark, sf001, -1).count()
    assert everyone == jobs.customer_totals(spark, sf001).count()
    with pytest.raises(TypeError):
        jobs.top_customers(spark, sf001, 2.5)


def test_preview_rows_are_stored_rows(spark, sf001, con):
    got = rows_of(jobs.invoice_line_preview(spark, sf001))
    assert len(got) == 5 and len(set(got)) == 5
    table = set(duck_rows(con, "SELECT * FROM invoice_lines"))
    assert set(got) <= table
    assert jobs.invoice_line_preview(spark, sf001, 0).count() == 0
    assert jobs.invoice_line_preview(spark, sf001, -1).count() == len(table)


def test_outcome_merge_is_split_independent_and_idempotent(spark, odd, tmp_path):
    requests = spark.read.parquet(f"{odd}/translation_requests.parquet")
    replies = spark.read.parquet(f"{odd}/translation_replies.parquet")
    whole = rows_of(translation.outcomes(requests, replies))
    table = translation.outcome_store(spark, str(tmp_path / "outcomes"), width=64)
    late_first = replies.where("attempt > 1")
    early_later = replies.where("attempt <= 1")
    assert translation.merge_replies(table, late_first, "b1")
    assert translation.merge_replies(table, early_later, "b2")
    assert not translation.merge_replies(table, early_later, "b2")
    assert_close_rows(rows_of(translation.stored_outcomes(table, requests)), whole)


def test_resend_queue_sends_only_queued_requests(spark, sf001, tmp_path):
    requests = spark.read.parquet(f"{sf001}/translation_requests.parquet")
    languages = spark.read.parquet(f"{sf001}/languages.parquet")
    replies = spark.read.parquet(f"{sf001}/translation_replies.parquet")
    queue = translation.retry_queue(requests, languages, replies)
    queued = {r.request_id for r in queue.collect()}

    def make_send():
        def send(body):
            # Made-up service reply for the test: echo the user text as the translation.
            text = json.loads(body)["messages"][1]["content"]
            return json.dumps({"choices": [{"message": {"content": "T:" + text}}]})
        return send

    store = translation.translated_store(spark, str(tmp_path / "out"), width=64)
    assert translation.resend_queue(store, requests, languages, queue, make_send, "retry-1")
    assert not translation.resend_queue(store, requests, languages, queue, make_send, "retry-1")
    stored = store.current().collect()
    assert {r.request_id for r in stored} == queued
    assert all(r.status == "ok" and r.translation.startswith("T:") and r.error is None
               for r in stored)
