"""The whole dashboard job: every panel for every portfolio, one wide extract each.

Contracts and claims are loaded and classified once. Claims are tagged
with every portfolio they belong to (an explode, no join); contracts are
tagged only once per distinct contract selection, because component
portfolios share their parent's contracts. Exposure (active units by
month, units per customer) is computed per contract selection and then
handed to each portfolio through a small, parameter-sized mapping, so the
contract rows are never multiplied by the number of portfolios.

Each panel is one grouped aggregate keyed by portfolio, computed for all
portfolios in the same pass. Broad portfolios get three-month scorecards
and the component trend; component portfolios get scorecards over the
whole period and the failure profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ReportingPeriod
from ..operators import exposure
from ..operators.layout import side_by_side
from ..session import checkpoint_root, run_folder
from ..sources import sinks
from ..sources.tables import Tables
from .dashboard import (CHASSIS, DEFAULT_AS_OF, DEFAULT_MONTHS, ENGINE, DashboardPreset,
                        Portfolio, _tag, component_change, dealer_scorecard, failure_profiles,
                        monthly_cost_by_model)

MONEY = "decimal(38,2)"


def _selection_map(spark: SparkSession, portfolios: Sequence[Portfolio]):
    """Contract selections as pseudo-portfolios, and a frame mapping each to its portfolios."""
    selections, rows = {}, []
    for p in portfolios:
        sel = selections.setdefault(p.contracts, f"S{len(selections)}")
        rows.append((sel, p.name, p.kind))
    defs = [Portfolio(sel, "broad", pred) for pred, sel in selections.items()]
    mapping = spark.createDataFrame(rows, "selection string, portfolio string, kind string")
    return defs, mapping


def portfolio_slices(contracts: DataFrame, claims: DataFrame, preset: DashboardPreset
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(contracts tagged by contract selection, claims tagged by portfolio, selection map)."""
    spark = contracts.sparkSession
    defs, mapping = _selection_map(spark, preset.portfolios)
    tagged_contracts = _tag(exposure.clear_sentinel_dates(contracts), defs, "contracts") \
        .withColumnRenamed("portfolio", "selection")
    return tagged_contracts, _tag(claims, preset.portfolios, "claims"), mapping


def _for_kind(mapping: DataFrame, kind: str) -> DataFrame:
    return F.broadcast(mapping.where(F.col("kind") == kind).select("selection", "portfolio"))


def monthly_cpc_cpu_panel(contracts: DataFrame, claims: DataFrame, mapping: DataFrame,
                          period: ReportingPeriod, unit_key: Sequence[str]) -> DataFrame:
    """Per portfolio and month: active units, cost, claims, CPC and CPU."""
    selections = mapping.select("selection").distinct()
    units = (exposure.active_units_by_month(contracts, period, unit_key, ["selection"],
                                            selections)
             .join(F.broadcast(mapping.select("selection", "portfolio")), "selection")
             .drop("selection"))
    totals = exposure.monthly_totals(claims, period, ["portfolio"])
    return (units.join(totals, ["portfolio", "month_end"], "left")
            .select("portfolio", "month_end", "active_units",
                    F.coalesce("total_cost", F.lit(0).cast(MONEY)).alias("total_cost"),
                    F.coalesce("claim_count", F.lit(0).cast("bigint")).alias("claim_count"))
            .withColumn("cpc", rules.guarded_ratio(F.col("total_cost"), F.col("claim_count")))
            .withColumn("cpu", rules.guarded_ratio(F.col("total_cost"), F.col("active_units"))))


def customer_panel(contracts: DataFrame, claims: DataFrame, mapping: DataFrame,
                   period: ReportingPeriod, mode: str, kind: str,
                   window: tuple[int, int]) -> DataFrame:
    """Customer scorecard of every portfolio of one kind over one trailing window."""
    lo, hi = period.window(*window)
    units = (exposure.overlapping_units(contracts, lo, hi, mode, ["selection"])
             .join(_for_kind(mapping, kind), "selection").drop("selection"))
    names = _for_kind(mapping, kind).select("portfolio")
    totals = exposure.window_totals(
        claims.join(names, "portfolio", "left_semi").where(F.col("customer").isNotNull()),
        ["portfolio", "customer"], {"w": (lo, hi)})
    return (totals.join(units, ["portfolio", "customer"])
            .where(F.col("active_units") > 0)
            .select("portfolio", "customer", F.col("w_cost").alias("total_cost"),
                    F.col("active_units").cast("bigint").alias("active_units"),
                    F.col("w_count").alias("claim_count"))
            .withColumn("cpu", rules.guarded_ratio(F.col("total_cost"), F.col("active_units")))
            .withColumn("cpc", rules.guarded_ratio(F.col("total_cost"), F.col("claim_count"))))


def dashboard_panels(contracts: DataFrame, claims: DataFrame, period: ReportingPeriod,
                     preset: DashboardPreset, materialize: bool = False
                     ) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every panel of every portfolio, keyed by extract suffix, with its row order.

    With ``materialize``, the tagged contracts and claims are checkpointed
    once, so the panels (each materialised on its own to number its rows)
    read them back instead of scanning and rolling up the claim lines again.
    """
    tagged_contracts, tagged_claims, mapping = portfolio_slices(contracts, claims, preset)
    if materialize:
        checkpoint_root(contracts.sparkSession)
        tagged_contracts = tagged_contracts.checkpoint()
        tagged_claims = tagged_claims.checkpoint()
    broad = [p.name for p in preset.portfolios if p.kind == "broad"]
    component = [p.name for p in preset.portfolios if p.kind == "component"]
    broad_claims = tagged_claims.where(F.col("portfolio").isin(broad))
    component_claims = tagged_claims.where(F.col("portfolio").isin(component))
    whole = (1, period.n_months)

    customers = customer_panel(tagged_contracts, tagged_claims, mapping, period,
                               preset.customer_mode, "broad", (1, 3))
    dealers = dealer_scorecard(broad_claims, period, (1, 3), ["portfolio"])
    if component:
        customers = customers.unionByName(customer_panel(
            tagged_contracts, tagged_claims, mapping, period, preset.customer_mode,
            "component", whole))
        dealers = dealers.unionByName(dealer_scorecard(component_claims, period, whole,
                                                       ["portfolio"]))
    model = monthly_cost_by_model(tagged_claims, period, preset.model_col, ["portfolio"])
    cpc_cpu = monthly_cpc_cpu_panel(tagged_contracts, tagged_claims, mapping, period,
                                    preset.unit_key)
    trend = component_change(broad_claims, period, preset.desc_col, ["portfolio"])
    profiles = failure_profiles(component_claims, ["portfolio"])
    return {
        "13mnth": (model, ["month_end", preset.model_col]),
        "cpc_cpu": (cpc_cpu, ["month_end"]),
        "cust": (customers, ["customer"]),
        "dlr": (dealers, ["dealer", "dealer_type_code"]),
        "chg": (trend, [preset.desc_col]),
        "fail": (profiles, ["profile", "bucket", "in_service_year"]),
    }


def panel_layout(panels: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """A portfolio's panels side by side, aligned by row position in key order."""
    return side_by_side(panels, ["portfolio"])


def run_dashboard(spark: SparkSession, base_dir: str, preset: DashboardPreset,
                  as_of=DEFAULT_AS_OF, n_months: int = DEFAULT_MONTHS,
                  output_dir: str | None = None) -> DataFrame:
    """Load, classify, cut portfolios, build all panels and write one wide extract per
    portfolio (``portfolio=<name>/`` folders of headed CSV). Returns the extract as
    read back with its original column types."""
    t, period = Tables(spark, base_dir), ReportingPeriod.of(as_of, n_months)
    wide = panel_layout(dashboard_panels(preset.load_contracts(t, period),
                                         preset.load_claims(t, period), period, preset,
                                         materialize=True))
    wide = wide.repartitionByRange("portfolio", "row")
    path = output_dir or run_folder(spark, f"{preset.product.lower()}_dashboard")
    sinks.write_extract(wide, path, ["portfolio"])
    schema = wide.drop("portfolio").schema.add("portfolio", "string")
    return sinks.read_extract(spark, path, schema)


# ---------------------------------------------------- reports over tables

def chassis_dashboard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             n_months: int = DEFAULT_MONTHS,
                             output_dir: str | None = None) -> DataFrame:
    """The chassis job for its eight portfolios."""
    return run_dashboard(spark, base_dir, CHASSIS, as_of, n_months, output_dir)


def engine_dashboard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            n_months: int = DEFAULT_MONTHS,
                            output_dir: str | None = None) -> DataFrame:
    """The engine job for its seven portfolios."""
    return run_dashboard(spark, base_dir, ENGINE, as_of, n_months, output_dir)


def portfolio_slices_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Cleaned chassis contracts and claims tagged with each portfolio they belong to.

    One row per (portfolio, record): ``source`` says whether it is a
    contract or a claim; contracts appear under every portfolio of their
    contract selection.
    """
    t, period = Tables(spark, base_dir), ReportingPeriod.of(as_of, n_months)
    contracts, claims, mapping = portfolio_slices(CHASSIS.load_contracts(t, period),
                                                  CHASSIS.load_claims(t, period), CHASSIS)
    per_portfolio = contracts.join(F.broadcast(mapping.select("selection", "portfolio")),
                                   "selection").drop("selection")
    return (per_portfolio.select("portfolio", F.lit("contract").alias("source"), "vin",
                                 "customer", F.lit(None).cast("string").alias("claim_id"),
                                 F.lit(None).cast(MONEY).alias("total_cost"))
            .unionByName(claims.select("portfolio", F.lit("claim").alias("source"), "vin",
                                       "customer", "claim_id",
                                       F.col("total_cost").cast(MONEY).alias("total_cost"))))


def panel_layout_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """The chassis panels of every portfolio laid side by side (not written)."""
    t, period = Tables(spark, base_dir), ReportingPeriod.of(as_of, n_months)
    return panel_layout(dashboard_panels(CHASSIS.load_contracts(t, period),
                                         CHASSIS.load_claims(t, period), period, CHASSIS,
                                         materialize=True))
