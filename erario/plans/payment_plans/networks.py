"""Graph analysis of payment plans: co-owner groups and refinancing chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null, nulls_high_sort_keys
from erario.operators.aggregates import with_group_values
from erario.operators.graph import connected_components, find_roots
from erario.operators.ordered import add_window_measures, preceding_max
from erario.plans.ledger.movements import OBLIGATION
from erario.plans.payment_plans.postings import CUTOFF, PLAN, get_plan_members
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table


def plan_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxpayers into connected components, linked directly or transitively by jointly owned plans.

    The group ID is the smallest tax ID in the component. Adding an edge from each member to the plan's first
    member yields the same components as adding an edge for every pair of members.
    """
    members = get_plan_members(
        scan_table(spark, data_dir, "plan_records").filter(all_not_null(PLAN, "cuit"))
    )
    members = materialize(
        with_group_values(members, [PLAN], first_member=F.min("cuit"))
    )
    components = connected_components(
        members.select("cuit", "first_member").toDF("source", "target")
    )
    taxpayers = materialize(
        members.groupBy("cuit")
        .agg(F.count_if(F.col("cuit") == F.col("first_member")).alias("plans_led"))
        .join(components.withColumnRenamed("node", "cuit"), "cuit", "left")
        .withColumn("component", F.coalesce("component", "cuit"))
    )
    return with_group_values(
        taxpayers,
        ["component"],
        group_id=F.min("cuit"),
        group_size=F.count("*"),
        group_plans=F.sum("plans_led"),
    ).drop("component", "plans_led")


def plan_refinancing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan with the previous plan it refinanced and the root plan of its chain.

    Plans are ordered by first cut-off date (nulls last), then by plan number. The previous plan is
    the most recent earlier plan that shares an obligation.
    """
    snapshots = scan_table(spark, data_dir, "plan_snapshots").filter(all_not_null(PLAN))
    plan_obligations = materialize(
        with_group_values(
            snapshots.select(PLAN, OBLIGATION).distinct(),
            [PLAN],
            snapshots,
            started=F.min(CUTOFF),
        )
    )
    sort_keys = [*nulls_high_sort_keys("started"), F.col(PLAN)]
    with_predecessors = add_window_measures(
        plan_obligations,
        [OBLIGATION],
        sort_keys,
        {"earlier": preceding_max(F.struct(*sort_keys))},
    )
    predecessor = F.when(all_not_null(OBLIGATION), F.col("earlier"))
    parents = materialize(
        with_predecessors.groupBy(F.col(PLAN).alias("node")).agg(
            F.max(predecessor)[PLAN].alias("parent")
        )
    )
    return parents.join(find_roots(parents), "node").toDF(
        PLAN, "previous_plan", "root_plan", "depth"
    )
