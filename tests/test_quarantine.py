"""Tests for the execution cost and side effects of splitting logs into valid and quarantined rows."""

from adshelf.plans import intake
from tests.builders import APRIL_28, make_stacked_logs
from tests.costs import measure_execution


def test_validate_logs_writes_outputs_without_sort_or_shuffle(spark, tmp_path):
    logs = make_stacked_logs(
        spark, [(APRIL_28, "A", product, 1, 1, 1) for product in ("p", None)] * 50
    )
    original_conf, output_dfs = spark.conf.getAll, []
    metrics = measure_execution(
        spark,
        tmp_path / "log",
        lambda: output_dfs.extend(intake.validate_logs(logs, str(tmp_path / "out"))),
    )
    assert [df.count() for df in output_dfs] == [150, 150]
    assert (metrics.shuffled_rows, metrics.task_memory) == (0, 0)
    assert spark.conf.getAll == original_conf


def test_validate_logs_does_not_change_shared_session_config_during_write(
    spark, tmp_path, monkeypatch
):
    logs = make_stacked_logs(spark, [(APRIL_28, "A", "p", 1, 1, 1)])
    original_conf = spark.conf.getAll
    captured_confs = []
    original_save = type(logs.write).save

    def capture_conf_and_save(*args):
        captured_confs.append(spark.conf.getAll)
        original_save(*args)

    monkeypatch.setattr(type(logs.write), "save", capture_conf_and_save)
    intake.validate_logs(logs, str(tmp_path))
    assert captured_confs == [original_conf]
    assert not [
        table
        for table in spark.catalog.listTables("global_temp")
        if table.name.startswith("adshelf_")
    ]
