from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from martkit.cli import build_parser, main
from martkit.jobs import JOBS, STREAMING_JOBS, MAINTENANCE_JOBS
from tests import small_shop
from tests.support import make_arrow_table, collect_rows


def test_help_describes_every_job(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name in JOBS | MAINTENANCE_JOBS | STREAMING_JOBS:
        assert name in help_text
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        (
            "overdue_instalments_by_customer x --as-of 2008-02-29",
            "as_of",
            date(2008, 2, 29),
        ),
        ("lines_in_amount_band x --low 0.1", "low", Decimal("0.1")),
        ("customer_purchases_in_months x --months 2 3", "months", [2, 3]),
        ("yearly_sales_detail x --match-doc-type", "match_doc_type", True),
        ("top_weekdays x", "brand", "M1"),
    ],
)
def test_options_are_parsed_to_parameter_types(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_report_is_printed_or_written_to_parquet(spark, shop, tmp_path, capsys):
    main(["top_weekdays", shop, "--count", "1"])
    assert "Friday" in capsys.readouterr().out
    main(["top_weekdays", shop, "--brand", "M2", "--output", str(tmp_path / "out")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [("Monday", 99)]


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, location):
    pq.write_table(
        make_arrow_table("detadoc", small_shop.LINES), tmp_path / "first.parquet"
    )
    main(["flag_lines_in_amount_band", str(tmp_path), location, "--low", "30000"])
    assert collect_rows(spark.read.parquet(location), "montos") == [(50_000,)]


def test_maintenance_jobs_populate_and_reset_table(spark, location, capsys):
    main(["fill_table", location, "organizaciones", "7", "--seed", "1"])
    main(["reset_pharmacy", location])
    assert "|organizaciones|true|7|0|" in capsys.readouterr().out.replace(" ", "")
