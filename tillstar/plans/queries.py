"""Predefined pipeline jobs over the tables in ``data_dir``.

Each job writes its output to ``output_dir``, or to a new shared directory, and returns the result read back from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.analyses.standard import compute_standard_metrics
from tillstar.etl.staging import with_row_hash
from tillstar.operators.reshape import row_counts
from tillstar.plans import charts, consolidate, report, results
from tillstar.plans.extract import SNAPSHOT, extract
from tillstar.plans.load import load, load_strictly
from tillstar.plans.runs import PipelineRun
from tillstar.plans.transform import transform
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import cast_decimals_to_double
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.store import Workspace
from tillstar.warehouse.catalog import FACT, TABLES, Warehouse
from tillstar.warehouse.marts import VIEWS
from tillstar.warehouse.star import Star


def extract_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Land the sheets as delimited files, then write the typed raw snapshot and its data quality profile."""
    store = Workspace(spark, output_dir).store("snapshot")
    return cast_decimals_to_double(
        extract(read_table(spark, data_dir, "sheet_rows"), store, force).read(SNAPSHOT)
    )


def transform_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw snapshot, write the four dimensions and the fact table, and return the fact table."""
    star_version = transform(
        read_table(spark, data_dir, "raw_sales"),
        Workspace(spark, output_dir).store("star"),
    )
    return cast_decimals_to_double(star_version.read(FACT))


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_staging: bool = True,
) -> DataFrame:
    """Rebuild the warehouse from the raw snapshot and return the row count of every table and view."""
    workspace = Workspace(spark, output_dir)
    raw_df = read_table(spark, data_dir, "raw_sales")
    warehouse = Warehouse(workspace.store("warehouse"))
    load(raw_df, transform(raw_df, workspace.store("star")), warehouse, with_staging)
    return warehouse.row_counts(*TABLES, *VIEWS)


def strict_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema directly from the sheet rows using the strict rules, and return the fact table."""
    warehouse = Warehouse(Workspace(spark, output_dir).store("warehouse"))
    load_strictly(warehouse, with_row_hash(read_table(spark, data_dir, "sheet_rows")))
    return cast_decimals_to_double(warehouse.store.current().read(FACT))


def etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, transform and load the sheets, and return the loaded warehouse's monthly revenue view."""
    run = PipelineRun(Workspace(spark, output_dir))
    run.etl(read_table(spark, data_dir, "sheet_rows"))
    return cast_decimals_to_double(run.warehouse.table("v_revenue_monthly"))


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: bool = False,
) -> DataFrame:
    """Run the pipeline end to end, loading the warehouse only if needed, and return the published KPIs."""
    run = PipelineRun(Workspace(spark, output_dir))
    run.refresh(read_table(spark, data_dir, "sheet_rows"), reload)
    return cast_decimals_to_double(run.stored("kpis").read(results.KPI))


def loaded_warehouse_analyses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Run the eight standard analyses, or only those in ``names``, loading the warehouse first if needed."""
    run = PipelineRun(Workspace(spark, output_dir))
    if not run.is_loaded():
        run.etl(read_table(spark, data_dir, "sheet_rows"))
    return compute_standard_metrics(run.warehouse.star(), names)


def shop_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the main warehouse and the sister shop's snapshot into one star schema; return sales by market."""
    workspace = Workspace(spark, output_dir)
    store = workspace.store("consolidated")
    sister_version, _ = run_concurrently(
        spark,
        lambda: transform(
            read_table(spark, data_dir, "raw_sales"), workspace.store("sister_star")
        ),
        lambda: consolidate.load_shop(store, "main", Star.read(spark, data_dir)),
    )
    consolidate.load_shop(store, "sister", Star.stored(sister_version))
    return cast_decimals_to_double(consolidate.trade_by_market(store.current()))


def kpi_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sixteen warehouse KPIs as JSON and CSV, and return them."""
    kpis = results.publish_kpis(
        read_table(spark, data_dir, "wh_sales"),
        Workspace(spark, output_dir).store("kpis"),
    )
    return cast_decimals_to_double(kpis.read(results.KPI))


def sales_analysis_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = MAIN_RULES,
) -> DataFrame:
    """Publish the fourteen analysis tables as CSV, then read them back and return their row counts."""
    store = Workspace(spark, output_dir).store("results")
    version = results.publish_analyses(Star.read(spark, data_dir), store, rules=rules)
    return row_counts(
        {name: version.read(name) for name in sorted(version.tables)}, "table_name"
    )


def report_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the results the report requires, then compute its findings from the published files."""
    workspace = Workspace(spark, output_dir)
    star = Star.read(spark, data_dir)
    kpis, analyses = run_concurrently(
        spark,
        lambda: results.publish_kpis(star.sales, workspace.store("kpis")),
        lambda: results.publish_analyses(
            star, workspace.store("report_inputs"), report.REQUIRED_TOPICS
        ),
    )
    return cast_decimals_to_double(
        report.publish_findings(kpis, analyses, workspace.store("report")).read(
            report.FINDINGS
        )
    )


def report_chart_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = MAIN_RULES,
) -> DataFrame:
    """Publish the analyses, then derive and publish the data series for the report's twelve charts."""
    workspace = Workspace(spark, output_dir)
    star = Star.read(spark, data_dir)
    analyses = results.publish_analyses(star, workspace.store("results"), rules=rules)
    return charts.publish_charts(analyses, star.sales, workspace.store("charts")).read(
        charts.SERIES
    )
