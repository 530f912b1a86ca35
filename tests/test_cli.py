from __future__ import annotations

import pytest

from starloom.cli import main
from tests.brute_force import loads
from tests.support.compare import assert_same_rows
from tests.support.tables import read_folder


def test_daily_workflow_end_to_end(spark, data_dir, tmp_path, capsys):
    folder = str(data_dir / "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    main(["import", folder, warehouse])
    with pytest.raises(FileExistsError):
        main(["import", folder, warehouse])
    main(["daily", f"{folder}/api_pages.parquet", warehouse])
    main(["release", warehouse])
    main(["compact", warehouse])

    main(
        ["sql", warehouse, "TABLE v_item_analysis", "--output", str(tmp_path / "lines")]
    )
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    assert_same_rows(lines_df, loads.daily_incremental_run(read_folder(folder)))

    main(["job", "quality.stored.stored_integrity_audit", warehouse])
    main(["export", warehouse, str(tmp_path / "extract")])
    stdout = capsys.readouterr().out
    assert "line_product" in stdout and "extract/v_sales_analysis" in stdout
