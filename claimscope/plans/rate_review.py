"""Reviews of rate plans: what they leave unpriced, and how their rates compare with claims.

Coverages and claims are reduced to cohorts (engine, emission-year, term) before they meet the
plans, whose tables have a fixed size. Plans price by segment; the reviews compare whole
cohorts and average a plan's figures over its segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import null_sentinel, reporting_cutoffs
from ..sources import extracts
from ..sources.tables import Tables
from . import rates
from .claims import MONEY, distinct_lines

SCENARIOS = ("real", "strategic")
COHORT = ("engine_model", "emission_year")


def _emission_year(in_service_year: Column) -> Column:
    """Label of an emission group and in-service year as the plans have it; null if either is."""
    return F.concat(F.col("emission_group"), F.lit("-"), in_service_year.cast("string"))


def _with_plans(cohorts: DataFrame, products: DataFrame) -> DataFrame:
    """``cohorts`` with each plan whose product is their engine in their emission-year.

    The engine's name depends on both, so this compares every cohort with the few plans.
    """
    own = F.col("engine_model") == rules.engine_model_code(F.col("product"), F.col("emission_year"))
    return cohorts.join(F.broadcast(products), own).drop("product")


# ------------------------------------------------------------ completeness

def rate_plan_gaps(forecast: DataFrame, products: DataFrame, groups: DataFrame, failure_rates: DataFrame, cpc: DataFrame,
                   time_factors: DataFrame, mileage_factors: DataFrame) -> DataFrame:
    """Sold terms for which a plan lacks a factor, failure rate or cost per claim, with their units.

    ``forecast`` holds the coverages, ``products`` one product per plan; the others are the plan
    tables. A missing part would price the term at zero, wholly or for some planning groups.
    """
    term = (*COHORT, "months", "miles")
    sold = forecast.withColumn("emission_year", _emission_year(F.col("in_service_year"))).dropna(subset=[*term])
    terms = (_with_plans(sold.groupBy(*term).agg(F.count_distinct("vin").alias("units")), products)
             .withColumn("reference_months", rules.reference_term(F.col("months"))))

    def factors(table: DataFrame, **keys: str) -> DataFrame:
        rated = table.where(F.col("coverage_code") == rates.RATING_COVERAGE)
        return rated.select("plan_id", "emission_year", *(F.col(c).alias(name) for name, c in keys.items())).distinct()

    own = groups.select("plan_id", "planning_group").distinct()
    n_groups = own.groupBy("plan_id").agg(F.count("*").alias("n_groups"))

    def priced_groups(table: DataFrame, name: str, *keys: str) -> DataFrame:
        found = table.join(own, ["plan_id", "planning_group"], "left_semi")
        return found.groupBy("plan_id", "emission_year", *keys).agg(F.count_distinct("planning_group").alias(name))

    key = ["plan_id", "emission_year"]
    found = (terms
             .join(factors(time_factors, months="months").withColumn("timed", F.lit(True)), [*key, "months"], "left")
             .join(factors(mileage_factors, miles="miles", reference_months="months").withColumn("driven", F.lit(True)),
                   [*key, "miles", "reference_months"], "left")
             .join(n_groups, "plan_id", "left")
             .join(priced_groups(cpc, "with_cpc"), key, "left")
             .join(priced_groups(failure_rates.withColumnRenamed("months", "reference_months"), "with_rate", "reference_months"),
                   [*key, "reference_months"], "left"))

    def without(name: str) -> Column:
        return F.coalesce("n_groups", F.lit(0)) - F.coalesce(name, F.lit(0))

    return found.select(
        "plan_id", *term, "units", F.col("timed").isNull().alias("no_time_factor"), F.col("driven").isNull().alias("no_mileage_factor"),
        without("with_cpc").alias("groups_without_cpc"), without("with_rate").alias("groups_without_rate"),
    ).where("no_time_factor or no_mileage_factor or groups_without_cpc > 0 or groups_without_rate > 0")


# ----------------------------------------------------------------- backtest

def plan_rate_backtest(maturity: DataFrame, lines: DataFrame, products: DataFrame, groups: DataFrame,
                       failure_rates: DataFrame, cpc: DataFrame) -> DataFrame:
    """Observed failure rate and cost per claim of expired coverages, beside the planned ones.

    ``maturity`` holds the coverages and ``lines`` the claim lines that count. A vehicle's claims
    count up to the latest end of its coverages in the cohort.
    """
    cohort = (*COHORT, "term")
    ended = (maturity.where((F.col("status") == "EXPIRED") & null_sentinel(F.col("end_date")).isNotNull())
             .select("vin", "engine_model", _emission_year(F.year("in_service_date")).alias("emission_year"),
                     F.col("reference_term").alias("term"), "end_date"))
    vehicles = ended.dropna(subset=[*cohort]).groupBy("vin", *cohort).agg(F.max("end_date").alias("last_end"))
    units = _with_plans(vehicles.groupBy(*cohort).agg(F.count("*").alias("units")), products)

    repairs = (distinct_lines(lines, ["vin", "claim_id", "component_code", "repair_date", "cost"])
               .join(vehicles, "vin").where("repair_date <= last_end")
               .groupBy(*cohort, "component_code", "claim_id").agg(F.sum("cost").alias("cost")))
    members = groups.select("plan_id", "planning_group", "component_code").distinct()
    observed = (_with_plans(repairs, products).join(members, ["plan_id", "component_code"])
                .groupBy("plan_id", *cohort, "planning_group", "claim_id").agg(F.sum("cost").alias("cost"))
                .groupBy("plan_id", *cohort, "planning_group").agg(F.count("*").alias("claims"), F.sum("cost").alias("cost")))

    price = ["plan_id", "planning_group", "emission_year"]
    planned_rates = failure_rates.groupBy(*price, F.col("months").alias("term")).agg(
        *(F.avg(f"{s}_rate").alias(f"planned_{s}_rate") for s in SCENARIOS))
    planned_cpc = cpc.select(*price, *(F.col(f"{s}_cpc").alias(f"planned_{s}_cpc") for s in SCENARIOS))
    claims = F.coalesce("claims", F.lit(0))
    cost = F.coalesce("cost", F.lit(0)).cast(MONEY)
    return (units.join(members.select("plan_id", "planning_group").distinct(), "plan_id")
            .join(observed, ["plan_id", *cohort, "planning_group"], "left")
            .join(planned_rates, [*price, "term"], "left").join(planned_cpc, price, "left")
            .select("plan_id", *cohort, "planning_group", "units", claims.alias("claims"), cost.alias("cost"),
                    (claims / F.col("units")).alias("observed_rate"),
                    F.when(claims > 0, cost.cast("double") / claims).alias("observed_cpc"),
                    *(f"planned_{s}_rate" for s in SCENARIOS), *(f"planned_{s}_cpc" for s in SCENARIOS)))


# ----------------------------------------------------------------- accuracy

def _product(*factors: Column) -> Column:
    """Product of the factors, 0 if one is missing."""
    out = factors[0]
    for factor in factors[1:]:
        out = out * factor
    return F.coalesce(out, F.lit(0.0))


def reference_rates(shares: DataFrame, failure_rates: DataFrame, cpc: DataFrame) -> DataFrame:
    """A component's rate at each reference term: failure rate x cost per claim x share, averaged
    over its rows in ``shares``."""
    price = ["plan_id", "planning_group", "emission_year"]
    failures = failure_rates.groupBy(*price, F.col("months").alias("reference_months")).agg(
        *(F.avg(f"{s}_rate").alias(f"{s}_rate") for s in SCENARIOS))
    terms = F.explode(F.array(*(F.lit(months) for months, _ in rates.REFERENCE_TERMS))).alias("reference_months")
    return (shares.select("*", terms).join(failures, [*price, "reference_months"], "left")
            .join(cpc.select(*price, *(f"{s}_cpc" for s in SCENARIOS)), price, "left")
            .groupBy("plan_id", "emission_year", "component_code", "reference_months")
            .agg(*(F.avg(_product(F.col(f"{s}_rate"), F.col(f"{s}_cpc"), F.col("share"))).alias(s) for s in SCENARIOS)))


def term_scales(terms: DataFrame, time_factors: DataFrame, mileage_factors: DataFrame) -> DataFrame:
    """By what a plan's rate at the reference term is multiplied for each of the sold ``terms``.

    Factors are means over the plan's segments; the net factor also over its terms. A term for
    which a factor is missing has no row.
    """
    key = ["plan_id", "emission_year"]
    rated = F.col("coverage_code") == rates.RATING_COVERAGE
    time = time_factors.where(rated).groupBy(*key, "months").agg(
        *(F.avg(F.col(f"{s}_cost") * F.col("month_factor")).alias(s) for s in SCENARIOS))
    miles = mileage_factors.where(rated).groupBy(*key, "miles", F.col("months").alias("reference_months")).agg(
        F.avg("mileage_factor").alias("mileage"))
    net = time_factors.where(rated).groupBy(*key).agg(F.avg("net_factor").alias("net"))
    at = F.create_map(*(F.lit(v) for term in rates.REFERENCE_TERMS for v in term))
    sold = terms.withColumn("reference_months", rules.reference_term(F.col("months")))
    reference = (time.withColumnRenamed("months", "reference_months").withColumn("miles", at[F.col("reference_months")])
                 .join(miles, [*key, "miles", "reference_months"])
                 .select(*key, "reference_months", *((F.col(s) * F.col("mileage")).alias(f"reference_{s}") for s in SCENARIOS)))
    return (sold.join(time, "months").join(miles, [*key, "miles", "reference_months"])
            .join(reference, [*key, "reference_months"]).join(net, key)
            .select(*key, "months", "miles", *(
                F.try_divide(F.col(s) * F.col("mileage") * F.col("net"), F.col(f"reference_{s}")).alias(f"{s}_scale")
                for s in SCENARIOS)))


def cohort_accuracy(summary: DataFrame, components: DataFrame, actuals: DataFrame, engines: DataFrame, shares: DataFrame,
                    failure_rates: DataFrame, cpc: DataFrame, time_factors: DataFrame, mileage_factors: DataFrame) -> DataFrame:
    """Actual cost over planned paid cost per plan, engine, emission-year and component.

    ``summary`` and ``actuals`` are the cohorts and their cost by component, ``components`` what
    each package covers, ``engines`` the engines of each plan. Planned cost is the component's
    rate times the units' paid share. An emission-year that lacks the component takes the rate
    of the same engine's nearest earlier year that has it, else of the nearest later one.
    """
    covered = components.where("component_code is not null").select("package", "component_code").distinct()
    term = ["months", "miles"]
    paid = summary.groupBy(*COHORT, "package", *term).agg(F.sum(F.col("paid_share") * F.col("units")).alias("paid_units"))
    sold = (paid.join(covered, "package").groupBy(*COHORT, "component_code", *term)
            .agg(F.sum("paid_units").alias("paid_units")))
    cost = (actuals.join(covered, ["package", "component_code"], "left_semi")
            .groupBy("engine_model", _emission_year(F.col("in_service_year")).alias("emission_year"), "component_code")
            .agg(F.sum("actual_cost").alias("actual_cost")))

    years = shares.groupBy("plan_id", "engine_model", "component_code").agg(
        F.array_sort(F.collect_set("emission_year")).alias("years"))
    earlier = F.filter("years", lambda y: y <= F.col("emission_year"))
    nearest = F.coalesce(F.get(earlier, F.size(earlier) - 1), F.get("years", F.lit(0)))
    of_plan = (sold.join(engines, "engine_model").join(years, ["plan_id", "engine_model", "component_code"], "left")
               .select("plan_id", *COHORT, "component_code", *term, "paid_units", nearest.alias("rate_year"),
                       rules.reference_term(F.col("months")).alias("reference_months")))
    base = reference_rates(shares, failure_rates, cpc).withColumnRenamed("emission_year", "rate_year")
    scales = term_scales(sold.select(*term).distinct(), time_factors, mileage_factors).withColumnRenamed("emission_year", "rate_year")
    key = ["plan_id", *COHORT, "component_code"]
    planned = (of_plan.join(base, ["plan_id", "rate_year", "component_code", "reference_months"], "left")
               .join(scales, ["plan_id", "rate_year", *term], "left").groupBy(*key)
               .agg(*(F.sum(_product(F.col(s), F.col(f"{s}_scale"), F.col("paid_units"))).alias(f"planned_{s}") for s in SCENARIOS)))
    actual = F.coalesce("actual_cost", F.lit(0)).cast(MONEY)
    return planned.join(cost, [*COHORT, "component_code"], "left").select(
        *key, actual.alias("actual_cost"), *(f"planned_{s}" for s in SCENARIOS),
        *(F.try_divide(actual.cast("double"), F.col(f"planned_{s}")).alias(f"accuracy_{s}") for s in SCENARIOS))


# ---------------------------------------------------- reports over tables

def rate_plan_gaps_report(spark: SparkSession, base_dir: str, cutoff=rates.DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, base_dir)
    return rate_plan_gaps(
        rates.coverage_forecast_report(spark, base_dir, cutoff), rates.plan_products(t.rate_plans),
        rates.plan_component_groups(t.component_groups), rates.plan_failure_rates(t.failure_rates),
        rates.plan_cpc(t.planned_cpc, t.rate_plans), rates.plan_time_factors(t.rating_factors),
        rates.plan_mileage_factors(t.rating_factors, t.rate_plans))


def plan_rate_backtest_report(spark: SparkSession, base_dir: str, cutoff=rates.DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, base_dir)
    repair_cutoff, paid_cutoff, _ = reporting_cutoffs(cutoff)
    return plan_rate_backtest(
        rates.coverage_maturity_report(spark, base_dir, cutoff),
        extracts.lines_to_cutoff(t.claim_lines, repair_cutoff, paid_cutoff), rates.plan_products(t.rate_plans),
        rates.plan_component_groups(t.component_groups), rates.plan_failure_rates(t.failure_rates),
        rates.plan_cpc(t.planned_cpc, t.rate_plans))


def cohort_accuracy_report(spark: SparkSession, base_dir: str, cutoff=rates.DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, base_dir)
    inputs = rates.RatePlanInputs(spark, base_dir, cutoff).written(*rates.COHORT_INPUTS)
    forecast = inputs.forecast()
    costs = rates.plan_component_costs(t.component_costs, t.rate_plans)
    return cohort_accuracy(
        rates.cohort_summary(forecast, inputs.actuals), rates.package_components(inputs.forecasts, t.coverage_components),
        rates.cohort_actuals(forecast, inputs.actuals), costs.select("plan_id", "engine_model").distinct(),
        rates.base_year_share_report(spark, base_dir), rates.plan_failure_rates(t.failure_rates),
        rates.plan_cpc(t.planned_cpc, t.rate_plans), rates.plan_time_factors(t.rating_factors),
        rates.plan_mileage_factors(t.rating_factors, t.rate_plans))
