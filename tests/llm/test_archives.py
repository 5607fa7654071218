"""Round trips of web archives, and the ZIP directory against the standard library."""

import hashlib
import io
import zipfile

from pyarrow import fs

from spark_demand.llm import archives


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (7, "http://a/7", long), (3, None, long), (4, "http://a b/\r\n4", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long), (8, "u", "x" * 1000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int").repartition(3)
    packages = archives.write_archives(df, str(tmp_path / "out"))
    found = {r.page_id: r for r in archives.read_archives(packages).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == long and page_id != 7
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
    path = packages.first().path
    with fs.LocalFileSystem().open_input_stream(path) as f, zipfile.ZipFile(io.BytesIO(f.read())) as package:
        assert package.testzip() is None and package.namelist() == [archives.DATA, archives.INDEX]


def test_repeated_rows_and_empty_table(spark, tmp_path):
    schema = "page_id long, url string, html string"
    twice = spark.createDataFrame([(2, "u", "y" * 2000)] * 3, schema)
    found = archives.read_archives(archives.write_archives(twice, str(tmp_path / "a"))).collect()
    assert sorted((r.record_type, r.refers_to) for r in found if r.refers_to) == [("revisit", 2)] * 2 and len(found) == 3
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], schema), str(tmp_path / "b"))).count() == 0


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    file = io.BytesIO()
    contents = {f"m{i}": bytes([i]) * (50 + 60 * i) for i in range(5)}
    with zipfile.ZipFile(file, "w") as package:
        for name, data in contents.items():
            package.writestr(name, data)
        package.writestr("packed", b"z" * 500, zipfile.ZIP_DEFLATED)
    members = archives.stored_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[a : a + k] for n, (a, k) in members.items()} == contents
