"""Streams processed in several batches with a restart equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tickerlens.operators import quote_lines as ql
from tickerlens.operators import tickers as tk
from tickerlens.operators import updates as upd
from tickerlens.plans import queries as q
from tickerlens.sources import tables
from tickerlens.streaming import keyed_table as kt
from tickerlens.streaming.feed import FeedPipeline, industry_changes, industry_map
from tickerlens.streaming.ingest import LineIngest


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` separate files, in ``order`` chunks."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"stage{i}"))
    return [os.path.join(folder, f"stage{i}") for i in range(1, parts + 1)]


def _publish(stage, source, name):
    part = [p for p in os.listdir(stage) if p.endswith(".parquet")][0]
    os.link(os.path.join(stage, part), os.path.join(source, name))


def test_feed_stream_with_restart(spark, sf001, tmp_path):
    feed = tables.price_updates(spark, sf001)
    # arrival order: later messages land in later files
    stages = _split(feed, str(tmp_path / "stages"), 4, ["received_at", "update_id"])
    source = str(tmp_path / "source")
    os.makedirs(source)
    companies = tables.stock_list(spark, sf001)
    root = str(tmp_path / "state")

    for i, stage in enumerate(stages[:2]):
        _publish(stage, source, f"feed{i}.parquet")
    FeedPipeline(spark, root, companies).run_available(source, files_per_batch=1)
    # restart with a new pipeline object on the same folders, plus a redelivered file
    for i, stage in enumerate(stages[2:], start=2):
        _publish(stage, source, f"feed{i}.parquet")
    _publish(stages[0], source, "feed0_again.parquet")
    pipeline = FeedPipeline(spark, root, companies)
    pipeline.run_available(source, files_per_batch=1)

    last = upd.last_messages(feed)
    expected = last.where(F.col("action") == "upsert").drop("action")
    assert rows_of(pipeline.latest()) == rows_of(expected.select(*pipeline.latest().columns))
    stats = tk.ticker_year_stats(expected, keys=["ticker"])
    assert rows_of(pipeline.ticker_year_stats()) == rows_of(stats)
    changes = industry_changes(expected, industry_map(companies))
    assert rows_of(pipeline.industry_year_change()) == rows_of(changes)


def test_line_ingest_with_restart(spark, sf001, tmp_path):
    lines = tables.quote_lines(spark, sf001)
    stages = _split(lines, str(tmp_path / "stages"), 3, ["file_name", "line_no"])
    source = str(tmp_path / "source")
    os.makedirs(source)
    root = str(tmp_path / "ingest")
    _publish(stages[0], source, "lines0.parquet")
    LineIngest(spark, root).run_available(source)
    for i, stage in enumerate(stages[1:], start=1):
        _publish(stage, source, f"lines{i}.parquet")
    _publish(stages[1], source, "lines1_again.parquet")
    ingest = LineIngest(spark, root)
    ingest.run_available(source, files_per_batch=1)
    assert rows_of(ingest.rows()) == rows_of(ql.parse_quote_lines(lines))
    assert rows_of(ingest.rejects()) == rows_of(ql.quote_line_rejects(lines))


def test_streams_without_input_give_empty_tables(spark, tmp_path):
    source = str(tmp_path / "empty")
    os.makedirs(source)
    pipeline = FeedPipeline(spark, str(tmp_path / "feed"))
    pipeline.run_available(source)
    assert pipeline.latest().count() == 0
    assert pipeline.ticker_year_stats().columns[:2] == ["ticker", "year"]
    ingest = LineIngest(spark, str(tmp_path / "ingest"))
    ingest.run_available(source)
    assert ingest.rows().count() == 0 and ingest.rejects().count() == 0


def test_stream_queries_read_folders_and_notice_replaced_files(spark, sf0001, tmp_path):
    one, parts = str(tmp_path / "one"), str(tmp_path / "parts")
    for folder, tasks in ((one, 1), (parts, 3)):
        for name in (tables.PRICE_UPDATES, tables.STOCK_LIST, tables.QUOTE_LINES):
            tables.read_table(spark, sf0001, name).repartition(tasks).write.parquet(tables.table_path(folder, name))
    for query in (q.stream_latest_prices, q.stream_ticker_year_stats, q.stream_industry_year_change,
                  q.stream_quote_lines_ingest):
        expected = rows_of(query(spark, sf0001))
        assert expected
        assert rows_of(query(spark, one)) == rows_of(query(spark, parts)) == expected
    few = tables.price_updates(spark, sf0001).where("ticker < 'M'")
    few.write.mode("overwrite").parquet(tables.table_path(parts, tables.PRICE_UPDATES))
    tickers = q.stream_latest_prices(spark, parts).agg(F.max("ticker")).first()[0]
    assert tickers < "M"


def test_feed_survives_a_stop_in_the_middle_of_a_write(spark, sf0001, tmp_path, monkeypatch):
    feed = tables.price_updates(spark, sf0001)
    half = feed.select(F.percentile("update_id", 0.5)).first()[0]
    pipeline = FeedPipeline(spark, str(tmp_path / "state"), tables.stock_list(spark, sf0001))
    pipeline.process(feed.where(F.col("update_id") <= half), 0)
    write = kt.append

    def stopped(path, changes, batch_id):
        """Some of the batch's rows are written, then the job ends."""
        write(path, changes.limit(3), batch_id)
        raise KeyboardInterrupt

    monkeypatch.setattr(kt, "append", stopped)
    with pytest.raises(KeyboardInterrupt):
        pipeline.process(feed.where(F.col("update_id") > half), 1)
    monkeypatch.undo()
    again = FeedPipeline(spark, str(tmp_path / "state"), tables.stock_list(spark, sf0001))
    again.process(feed.where(F.col("update_id") > half), 1)
    whole = FeedPipeline(spark, str(tmp_path / "whole"), tables.stock_list(spark, sf0001))
    whole.process(feed, 0)
    for result in (FeedPipeline.latest, FeedPipeline.ticker_year_stats, FeedPipeline.industry_year_change):
        assert rows_of(result(again)) == rows_of(result(whole))
