"""Preventive-maintenance costs: what was paid per service, beside its list price.

Maintenance-contract claims are joined to the vehicle's build options; the
equipment variant that prices the service (air filter, dryer, axle,
engine, transmission, ...) is derived by ordered rules, and the list price
of (service, variant) is attached. Unpriced claims stay in the extract.

At scale the claim side is the large input; vehicles join on VIN (a
shuffle join on both sides, or a broadcast if AQE measures the vehicle side
as small), and the price list is a fixed-size table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..session import run_folder
from ..sources import extracts, sinks
from ..sources.tables import Tables

MAINTENANCE_COST_COLUMNS = (
    "vin", "claim_id", "paid_date", "in_service_date", "component_code", "paid_amount",
    "labor_amount", "parts_amount", "vehicle_in_service_date", "spec_id", "make", "base_model",
    "engine_family", "alt_engine_model", "vocation_code", "vocation_desc", "differential",
    "transmission", "air_dryer", "air_filter_code", "item_model", "service_type", "list_price")

# Text that stands for a vehicle built without an air dryer.
NO_AIR_DRYER = "No Air Dryer"


def with_item_model(df: DataFrame, service_col: str = "component_code") -> DataFrame:
    """Add ``engine_family`` and the pricing ``item_model`` to claim rows with vehicle columns."""
    family = rules.engine_family(F.col("engine_model"))
    engine = F.coalesce(family, F.col("alt_engine_model"))
    return (df.withColumn("engine_family", family)
            .withColumn("item_model", rules.service_item_model(
                F.col(service_col), engine, F.col("transmission"), F.col("differential"),
                F.col("air_dryer"), F.col("air_filter_code"))))


def maintenance_costs(claims: DataFrame, vehicles: DataFrame,
                      service_prices: DataFrame) -> DataFrame:
    """Maintenance claims with vehicle options, pricing variant and matched list price.

    ``claims`` are rolled-up maintenance claims. A VIN with several distinct
    vehicle rows yields several rows; a service priced twice for a variant
    yields two rows; a null variant matches a null price variant.
    """
    veh = (vehicles.distinct()
           .withColumnRenamed("in_service_date", "vehicle_in_service_date")
           .drop("customer", "build_date"))
    enriched = with_item_model(claims.join(veh, "vin", "left"))
    prices = service_prices.select(
        F.col("component_code").alias("_price_code"), F.col("item_model").alias("_price_model"),
        "service_type", "list_price")
    priced = enriched.join(
        prices,
        (enriched["component_code"] == prices["_price_code"])
        & enriched["item_model"].eqNullSafe(prices["_price_model"]),
        "left")
    return (priced.withColumn("air_dryer", F.coalesce("air_dryer", F.lit(NO_AIR_DRYER)))
            .select(*MAINTENANCE_COST_COLUMNS).distinct())


def price_variance(costs: DataFrame) -> DataFrame:
    """Paid amount against list price per service, equipment variant and list price.

    ``costs`` are the rows of :func:`maintenance_costs`. A claim counts once
    per price it matched (a service priced twice for a variant appears under
    both prices); claims of unpriced variants form a row with a null price
    and null differences. Every measure combines map-side, so a service and
    variant holding most claims is pre-aggregated in each task.
    """
    diff = F.col("paid_amount") - F.col("list_price")
    claims = costs.select("vin", "claim_id", "paid_date", "in_service_date", "component_code",
                          "paid_amount", "item_model", "list_price").distinct()
    return (claims.groupBy("component_code", "item_model", "list_price")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.coalesce(F.sum("paid_amount"), F.lit(0)).cast("decimal(38,2)")
                 .alias("paid_total"),
                 F.avg(diff).cast("double").alias("mean_difference"),
                 F.min(diff).alias("min_difference"),
                 F.max(diff).alias("max_difference"),
                 F.count_if(F.col("paid_amount") > F.col("list_price")).alias("claims_over_list")))


def service_item_models(claim_lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Pricing variant per distinct (service, VIN) of maintenance lines with a vehicle row."""
    pairs = (claim_lines.where(F.col("claim_type") == "MAINTENANCE_CONTRACT")
             .select("component_code", "vin").distinct())
    return (with_item_model(pairs.join(vehicles.distinct(), "vin", "inner"))
            .select("component_code", "vin", "item_model"))


# ---------------------------------------------------- reports over tables

def maintenance_claims_report(spark: SparkSession, base_dir: str, first_year: int = 2018,
                              last_year: int = 2022) -> DataFrame:
    """Maintenance-contract claims for priced services paid in the given years."""
    t = Tables(spark, base_dir)
    return extracts.maintenance_claims(t.claim_lines, t.service_prices, first_year, last_year)


def vehicle_specs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicle and build-option rows of vehicles with a maintenance claim."""
    t = Tables(spark, base_dir)
    return extracts.vehicle_specs(t.vehicles, maintenance_claims_report(spark, base_dir))


def engine_family_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engine family of each distinct vehicle engine model."""
    return (Tables(spark, base_dir).vehicles.select("engine_model").distinct()
            .withColumn("engine_family", rules.engine_family(F.col("engine_model"))))


def service_item_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pricing variant of each maintenance service and vehicle."""
    t = Tables(spark, base_dir)
    return service_item_models(t.claim_lines, t.vehicles)


def maintenance_costs_report(spark: SparkSession, base_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Priced maintenance claims; writes one headed extract and returns it as read back."""
    t = Tables(spark, base_dir)
    result = maintenance_costs(maintenance_claims_report(spark, base_dir), t.vehicles,
                               t.service_prices)
    path = output_dir or run_folder(spark, "maintenance_costs")
    sinks.write_extract(result, path)
    return sinks.read_extract(spark, path, result.schema)


def maintenance_price_variance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid against list price per maintenance service, variant and price."""
    t = Tables(spark, base_dir)
    return price_variance(maintenance_costs(maintenance_claims_report(spark, base_dir),
                                            t.vehicles, t.service_prices))
