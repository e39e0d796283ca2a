"""WARC archives: exact round trips, and what is left of archives that are damaged on purpose."""

import hashlib
import zlib
from pathlib import Path

from storelens.llm import warc
from storelens.llm.storage import run_folder

LONG = b"<p>" + b"long page " * 100_000
COPY = b"<p>" + b"same text " * 200
# Made-up pages: copies above and below the least size, NULLs, markup that looks like a record, a repeated row; "size" and "key" clash.
PAGES = [
    (1, "http://a.example/ä b\r\nX: y", COPY, 0, ""), (2, None, COPY, 0, ""), (9, "http://b.example", COPY, 0, ""), (3, "u", None, 0, ""), (4, "u", b"", 0, ""),
    (5, "u", b"short", 0, ""), (6, "u", b"short", 0, ""), (7, "u", LONG, 0, ""), (8, "u", b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n\x1f\x8b\x08", 0, ""),
    (None, "u", COPY, 0, ""), (11, "u", LONG + b"2", 0, ""), (11, "u", LONG + b"2", 0, ""),
]


def written(spark, pages=PAGES):
    folder = run_folder(spark, "pages")
    warc.write(spark.createDataFrame(pages, "id bigint, url string, payload binary, size int, key string"), folder)
    return folder


def test_round_trip(spark):
    rows = warc.read(spark, written(spark)).collect()
    assert not [r for r in rows if r.gap]
    key = lambda r: tuple(map(str, r))
    want = []
    for id, _, payload, *_ in PAGES:
        data = bytes(payload or b"")
        original = "9" if data == COPY and id != 9 else None
        want.append((None if id is None else str(id), original, len(data), hashlib.sha1(data).hexdigest(), b"" if original else data))
    assert sorted(((r.id, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in rows), key=key) == sorted(want, key=key)
    assert {r.type for r in rows if r.refers_to} == {"revisit"} and {r.type for r in rows if not r.refers_to} == {"response"}
    assert {r.url for r in rows if r.id == "1"} == {"http://a.example/%C3%A4%20b%0D%0AX:%20y"}
    assert "payload" not in warc.read(spark, written(spark), payloads=False).columns
    assert warc.read(spark, written(spark, [])).count() == 0


def records(n=6, pack=lambda data: zlib.compress(data, wbits=31)):
    return [pack(warc.record(str(k), "u", b"page %d " % k * 300, None, "2025-01-01T00:00:00Z")) for k in range(n)]


def found(data):
    parts = list(warc.salvage(data))
    return [one.id for *_, one in parts if not isinstance(one, str)], [(start, end) for start, end, one in parts if isinstance(one, str)]


def test_salvage_of_damaged_archives():
    for pack in (lambda data: zlib.compress(data, wbits=31), bytes):
        whole = records(pack=pack)
        edges = [sum(map(len, whole[:k])) for k in range(7)]
        assert found(b"".join(whole)) == (list("012345"), [])
        for hit in range(6):
            # A byte in the middle is changed, the record is cut off, or its start is overwritten.
            middle = len(whole[hit]) // 2
            for bad in (whole[hit][:middle] + bytes([whole[hit][middle] ^ 255]) + whole[hit][middle + 1 :], whole[hit][:middle], b"\0" * 9 + whole[hit][9:]):
                ids, gaps = found(b"".join([*whole[:hit], bad, *whole[hit + 1 :]]))
                assert ids == [str(k) for k in range(6) if k != hit]
                assert gaps == [(edges[hit], edges[hit] + len(bad))]
    assert found(b"") == ([], []) and found(b"noise") == ([], [(0, 5)])


def test_a_whole_member_with_a_damaged_record():
    plain = records(3, bytes)
    member = zlib.compress(plain[0] + plain[1][:-50] + plain[2], wbits=31)
    assert found(member + records()[5]) == (["0", "2", "5"], [(0, len(member))])


def test_damaged_files_are_read_in_spark(spark):
    folder = written(spark)
    for path in Path(folder.removeprefix("file:")).glob("part-*"):
        path.with_name(f"damaged-{path.name}").write_bytes(b"made-up damage" + path.read_bytes())
    rows = warc.read(spark, f"{folder}/damaged-*").collect()
    assert len([r for r in rows if r.gap is None]) == len(PAGES)
    assert {(r.start, r.end, r.gap) for r in rows if r.gap} == {(0, 14, "no record starts here")}
