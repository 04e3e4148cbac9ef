"""CSV values with commas, quotes and line breaks, from files cut into small splits and from archives."""

import csv
import io
import random
import zipfile

import pytest

from transitlens.operators.quality import feed_header_check
from transitlens.plans import builds
from transitlens.sources import feed_archive
from transitlens.sources.feed_csv import parse_member_lines, scan_feed_csv
from transitlens.sources.schemas import MEMBER_COLUMNS, MEMBER_TABLES
from transitlens.sources.storage import TableStore

SHAPES = MEMBER_COLUMNS["shapes.txt"]
PIECES = ["a", ",", '"', "\n", "\r\n", "é", " ", "\r", '""', "long value "]


def made_up_rows(count, seed):
    """Rows of odd values, most of them plain."""
    draw = random.Random(seed)
    odd = lambda: "".join(draw.choices(PIECES, k=draw.randrange(12)))
    return [(str(i), *(odd() if draw.random() < 0.2 else "plain" for _ in SHAPES[1:])) for i in range(count)]


def csv_text(header, rows, line_end="\n"):
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows([header, *rows])
    return text.getvalue()


def as_read(rows):
    return [tuple(v or None for v in row) for row in rows]


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.mark.parametrize("split", ["64b", "500b", "1m"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_survive_wherever_files_are_split(spark, tmp_path, split, line_end):
    files = [made_up_rows(60, 1), made_up_rows(1, 2), [], [("1", "x\n" * 900, "", '"\n"', "end")], made_up_rows(40, 3)]
    for i, rows in enumerate(files):
        write_file(tmp_path / "feed" / f"part {i}.csv", "\ufeff" * (i % 2) + csv_text(SHAPES, rows, line_end))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = scan_feed_csv(spark, str(tmp_path / "feed"), "shapes.txt").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, as_read([r for rows in files for r in rows])))


def land(folder, members, part=0):
    folder.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(folder / f"part-{part}.zip", "w") as archive:
        for member, text in members.items():
            archive.writestr(member, text)


def test_archive_members_keep_line_breaks_in_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_archive, "BLOCK_BYTES", 100)
    rows = made_up_rows(80, 4)
    land(tmp_path, {"shapes.txt": csv_text(SHAPES, rows)})
    blocks = list(feed_archive._blocks(zipfile.ZipFile(tmp_path / "part-0.zip"), "shapes.txt"))
    assert len(blocks) > 10 and all(block.count(b'"') % 2 == 0 for block in blocks)
    lines = feed_archive.member_lines(feed_archive.unpack_members(feed_archive.read_archives(spark, str(tmp_path))))
    got = parse_member_lines(lines, "shapes.txt").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, as_read(rows)))


def feed(rows):
    return {member: csv_text(MEMBER_COLUMNS[member], [(f"{member} {i}", *["a\nb"] * (len(MEMBER_COLUMNS[member]) - 1)) for i in range(rows)])
            for member in MEMBER_TABLES}


def test_archives_of_one_feed_date_are_one_snapshot(spark, tmp_path, scratch):
    store = TableStore(spark, scratch)
    load = lambda: {r.member: r.rows_loaded for r in builds.ingest_static_feed(spark, str(tmp_path), store).collect()}
    whole = feed(3)
    land(tmp_path / "2026-10-01", {"routes.txt": whole["routes.txt"]}, 0)
    with pytest.raises(ValueError, match="present=False"):
        load()
    land(tmp_path / "2026-10-01", {m: t for m, t in whole.items() if m != "routes.txt"}, 1)
    land(tmp_path / "2026-10-01", {"stops.txt": whole["stops.txt"]}, 2)
    assert load() == {m: 6 if m == "stops.txt" else 3 for m in MEMBER_TABLES}
    assert load() == {} and store.read("gtfs_stops").count() == 6
    # A changed part reloads its whole snapshot.
    land(tmp_path / "2026-10-01", {"stops.txt": feed(5)["stops.txt"]}, 2)
    assert load() == {m: 8 if m == "stops.txt" else 3 for m in MEMBER_TABLES}
    # One part with a wrong header stops the load of all.
    land(tmp_path / "2026-10-02", whole, 0)
    land(tmp_path / "2026-10-02", {"stops.txt": whole["stops.txt"].replace("stop_code", "code")}, 1)
    with pytest.raises(ValueError, match="stops.txt"):
        load()
    assert store.read("gtfs_stops").count() == 8


def test_a_member_passes_if_the_headers_of_all_parts_do(spark):
    rows = [("a", "shapes.txt", ",".join(SHAPES)), ("a", "shapes.txt", "shape_id"), ("b", "shapes.txt", ",".join(SHAPES))]
    report = feed_header_check(spark.createDataFrame(rows, "archive_path string, member string, header_line string"))
    assert {r.archive_path: r.passed for r in report.where("member = 'shapes.txt'").collect()} == {"a": False, "b": True}
