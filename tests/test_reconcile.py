"""Reconciliation operators on small tables with repeated and null keys."""


def test_layout_reports_show_the_stored_columns(spark, sf_dir, tmp_path):
    from peloton.plans import profiling, reconcile
    from peloton.sources.tables import read_stored

    for name in ("stage_results", "results_export"):
        read_stored(spark, sf_dir, name).limit(5).withColumnRenamed("team", f"team_of_{name}").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    shown = {r[0]: r for r in reconcile.compare_tables(spark, str(tmp_path)).collect()}
    assert "team" not in shown and {"team_of_stage_results", "team_of_results_export"} <= set(shown)
    assert "team_of_stage_results" in str(profiling.table_shape(spark, str(tmp_path)).collect())
