"""Documents written along the curve, and the files a filtering reader can skip."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from dashcart.llm import hilbert


def test_filters_on_source_or_language_skip_files(spark, scratch):
    rows = [(k, "word " * (k % 50), f"s{k % 8}", f"l{k // 8 % 8}") for k in range(1600)]
    rows += [rows[5], rows[5], (None, None, None, "l1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    hilbert.write_shards(docs, f"{scratch}/shards", 16)
    back = spark.read.parquet(f"{scratch}/shards").select(docs.columns)
    assert back.count() == len(rows) and back.exceptAll(docs).count() == 0
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/shards/shard=*/*.parquet")]
    assert len(files) == 16
    for name, value in (("source", "s3"), ("lang", "l3")):
        place = files[0].schema.names.index(name)
        stats = [m.row_group(g).column(place).statistics for m in files for g in range(m.num_row_groups)]
        assert sum(s.min <= value <= s.max for s in stats) <= 12
