"""Query tables: contents, the CSV round trip and keyed lookups."""

import pytest
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.plans import query_tables as qt
from starloom.sinks.files import write_text_table


def test_tables_in_ranges_take_one_shuffle(spark, sf_small, capsys):
    history = qt.listening_history_of(read_table(spark, sf_small, "activity_log"))
    key = ["session_id", "item_in_session"]
    qt.session_items_of(history.repartitionByRange("sessionId", "itemInSession")).sortWithinPartitions(*key).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_lookup_filter_is_pushed(spark, sf_small, scratch, capsys):
    items = qt.session_items(spark, sf_small, out=f"{scratch}/items")
    qt.key_lookup(items, {"session_id": 5}, ["item_in_session"]).explain()
    assert "PushedFilters: [IsNotNull(session_id), EqualTo(session_id,5)]" in capsys.readouterr().out


def test_listeners_of_one_song_lie_in_several_files(spark, scratch):
    rows = spark.range(30_000).selectExpr("'hit' as song", "cast(id as string) as user_id").unionByName(
        spark.range(9).selectExpr("concat('song', id) as song", "'1' as user_id")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = qt.store_query_table(rows, f"{scratch}/listeners", ["song"], ["user_id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored.where("song = 'hit'").select(F.input_file_name()).distinct().count() > 3
