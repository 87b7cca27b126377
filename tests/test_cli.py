"""Test the command-line interface."""

import pytest

from prepkit.cli import find_commands, main
from prepkit.functions.columns import MissingColumnError
from prepkit.sources.catalog import read_table


@pytest.mark.parametrize("kind", ["run", "report", "stream"])
def test_help_lists_every_command(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([kind, "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in find_commands()[kind])


def test_run_writes_all_tables_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    argv = ["run", "roll_split", sample_dir, "--seed", "1", "--out", str(tmp_path)]
    main(argv, spark)
    for name, num_rows, num_cols in spark.read.parquet(
        str(tmp_path / "split_shapes")
    ).collect():
        output_df = spark.read.parquet(str(tmp_path / name))
        assert (output_df.count(), len(output_df.columns)) == (num_rows, num_cols)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(argv, spark)


def test_report_prints_to_stdout(spark, sample_dir, capsys):
    main(["report", "nulls_by_column", sample_dir], spark)
    assert "calculatedfinishedsquarefeet" in capsys.readouterr().out


def test_stream_processes_available_data(spark, sample_dir, tmp_path):
    main(["stream", "latest_transaction", sample_dir, str(tmp_path)], spark)
    assert list(tmp_path.glob("table/*/*/_SUCCESS"))


def test_load_csv_applies_declared_schema(spark, tmp_path):
    csv_path = tmp_path / "flowers.csv"
    header = "Species,Flower Id,Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Note"
    csv_path.write_text(f"{header}\n007,1,5.1,3,,0.2,dropped\n")
    main(["load", "flowers", str(tmp_path), "csv", str(csv_path)], spark)
    assert read_table(spark, str(tmp_path), "flowers").collect() == [
        (1, 5.1, 3, None, 0.2, "007")
    ]
    with pytest.raises(MissingColumnError, match="storydesc"):
        main(["load", "storytype", str(tmp_path), "csv", str(csv_path)], spark)
