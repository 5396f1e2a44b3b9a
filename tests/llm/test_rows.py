"""Row numbers of a table of files made up for the test."""

from __future__ import annotations

from tillroll.llm.rows import numbered


def test_numbers_hold_when_the_cluster_changes_its_size(spark, tmp_path):
    for part in range(6):
        spark.range(part * 1000, part * 1000 + 1000 - part).toDF("Row").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    before = {k: spark.conf.get(k, None) for k in ["spark.sql.files.openCostInBytes", "spark.sql.leafNodeDefaultParallelism"]}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        docs, row = numbered(spark.read.parquet(str(tmp_path / "t")))
        assert row == "row_"
        seen = []
        # Spark takes this setting for the number of cores.
        for cores in (2, 5, 16):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(cores))
            seen.append({r["row_"]: r["Row"] for r in docs.select("*").collect()})
        assert seen[0] == seen[1] == seen[2] and len(seen[0]) == 5985
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
