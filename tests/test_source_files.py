"""Files from which every value comes back, and the tables staged from them."""

import json
import os
import random

import pytest

from starloom.plans import arrivals, music, source_assessment
from starloom.sinks.files import to_columnar, write_text_table
from starloom.sources.files import read_text_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("sep,header", [(",", True), (";", False)])
def test_text_tables_restore_every_value(spark, scratch, sep, header):
    rng = random.Random(4)
    bits = ["", " ", "a", "é", '"', '""', ",", ";", "\n", "\r", "\r\n", "\\", "\\N", "\t", "#", "'", "NULL"]
    rows = [(None, None), ("", ""), (None, ""), ("", None)]
    rows += [tuple(None if rng.random() < 0.1 else "".join(rng.choices(bits, k=rng.randint(0, 5))) for _ in range(2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a string, b string")
    write_text_table(df.repartition(3), f"{scratch}/text", sep, header)

    def key(row):
        return tuple((v is not None, v) for v in row)

    back = read_text_table(spark, f"{scratch}/text", None if header else df.schema, sep, header)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)
    copied = to_columnar(spark, f"{scratch}/text", f"{scratch}/parquet", df.schema, sep, header)
    assert sorted(map(tuple, copied.collect()), key=key) == sorted(rows, key=key)


def test_columns_are_assessed_exactly(spark):
    df = spark.createDataFrame([("a", 1.5), ("A", None), ("", 1.5), (None, 2.0), ("a", 1.5)], "t string, `x.y` double")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in source_assessment.assess_columns(df).collect()}
    assert got == {"t": (5, 1, 3), "x.y": (5, 1, 2)}


def test_song_documents_are_found_at_any_depth(spark, scratch):
    songs = [
        {"song_id": "s1", "title": " É" + "x" * 300, "artist_name": " \t\n", "duration": 1.234565, "year": 0, "num_songs": 1},
        {"song_id": "s2", "title": "b", "artist_location": "", "artist_latitude": 1.25},
    ]
    for k, song in enumerate(songs):
        os.makedirs(f"{scratch}/songs/{'deep/' * k}")
        with open(f"{scratch}/songs/{'deep/' * k}song.json", "w") as file:
            json.dump(song, file)
    for _ in range(2):
        staged = music.stage_song_files(spark, f"{scratch}/songs", f"{scratch}/staged")
    one, two = staged.orderBy("song_id").collect()
    assert staged.columns == list(music.SONG_STAGING_COLUMNS) and staged.schema["duration"].dataType.simpleString() == "decimal(12,5)"
    assert (one.title, one.artist_name, str(one.duration)) == (" É" + "x" * 254, None, "1.23457")
    assert (two.artist_location, two.duration, two.artist_latitude, two.year) == (None, None, 1.25, None)


@pytest.mark.parametrize("root", ["sf_small", "odd_root"])
def test_arrivals_by_state(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same_rows(arrivals.arrivals_by_state(spark, root), root, arrivals.ARRIVALS_BY_STATE_SQL)
