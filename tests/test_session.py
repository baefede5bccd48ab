import os

from flagforge.session import checkpoint_root, stage_result, stage_table


def test_only_tables_staged_on_the_way_are_removed(spark):
    folder = os.path.join(checkpoint_root(spark), "stages")
    earlier = stage_table(spark.range(3), "earlier")

    def build():
        part = stage_table(spark.range(5), "on-the-way")
        return part.unionAll(stage_table(part, "on-the-way"))

    result = stage_result(spark, "result", build)
    assert result.count() == 10 and earlier.count() == 3
    assert not [f for f in os.listdir(folder) if f.startswith("on-the-way")]
