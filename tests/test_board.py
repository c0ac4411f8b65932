"""The region board is refreshed with every report file, however many arrive at once."""

from __future__ import annotations

import os

import pytest

from postlytics.streaming.board import region_board


@pytest.mark.parametrize("at_once", [1, 2, None])
def test_board_after_each_file(spark, tmp_path, at_once):
    # made-up reports; the one of batch 3 arrives before that of batch 2
    made = [(1, "10,0.5,MA\n4,0.1,TX\n"), (3, "20,-0.5,MA\n"), (2, "30,0.9,MA\n7,0.2,ON\n"), (4, "n/a,,MA\n")]
    for at, (batch, text) in enumerate(made):
        folder = tmp_path / "reports" / f"batch_id={batch}"
        folder.mkdir(parents=True)
        (folder / "part-0.csv").write_text("count,average,location\n" + text)
        os.utime(folder / "part-0.csv", (1_000 + at, 1_000 + at))
    watched = spark.createDataFrame([("region", "MA"), ("region", "ON")], "kind string, term string")
    for _ in range(2):  # a restart reads no file again
        board = region_board(spark, str(tmp_path / "reports"), watched, str(tmp_path / "out"), max_files_per_trigger=at_once)
        assert sorted(tuple(r) for r in board.collect()) == [("MA", -0.5, 20, 3), ("ON", 0.2, 7, 2)]
    boards = spark.read.parquet(str(tmp_path / "out" / "snapshots")).where("file_path IS NOT NULL")
    seen = sorted((r.arrived.timestamp(), r.location, r.n_posts) for r in boards.collect())
    assert seen == [(1_000, "MA", 10), (1_001, "MA", 20), (1_002, "MA", 20), (1_002, "ON", 7), (1_003, "MA", 20), (1_003, "ON", 7)]
    assert len(list((tmp_path / "out" / "snapshots").glob("epoch=*"))) == (-(-len(made) // at_once) if at_once else 1)
