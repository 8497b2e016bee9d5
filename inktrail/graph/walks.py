"""PageRank and personalised PageRank."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.structure import Edges, Graph
from inktrail.scratch import stage

DAMPING = 0.85

# Number of iterations that share one job and one shuffle of the edges.
_STEPS_PER_JOB = 6
# The error shrinks by a factor of DAMPING per iteration, so the remaining error is this fraction
# of the change over the last job.
_ERROR_PER_CHANGE = DAMPING**_STEPS_PER_JOB / (1 - DAMPING**_STEPS_PER_JOB)


def page_rank(graph: Graph, tolerance: float = 0.005) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``tolerance`` bounds the estimated relative error of each score.
    """
    restart_weights = graph.nodes.withColumn("restart", F.lit(1.0))
    return _run_power_iteration(
        graph, restart_weights, lambda metrics: metrics["worst_change"], tolerance
    )


def personalised_page_rank(
    graph: Graph, seeds: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Like ``page_rank``, but the random walk restarts only at ``seeds`` (distinct ``node``).

    ``tolerance`` bounds the total (L1) error. Without seeds, every score is 0.
    """
    restart_weights = graph.nodes.join(
        seeds.withColumn("restart", F.lit(1.0)), "node", "left"
    ).fillna(0.0)
    # Normalising the visits can at most double their error.
    return _run_power_iteration(
        graph,
        restart_weights,
        lambda metrics: 2 * metrics["change"] / metrics["visits"],
        tolerance,
    )


def _run_power_iteration(
    graph: Graph,
    restart_weights: DataFrame,
    measure_change: Callable[[dict], float],
    tolerance: float,
) -> DataFrame:
    """Solve ``visits = restart + DAMPING * (visits propagated along edges)``, then normalise.

    Teleporting from a dangling node is equivalent to a restart, so dangling nodes only scale the
    solution and an iteration needs no global sum. Between jobs, the visits are rescaled so that
    terminating mass equals restart mass, which removes the slowest-decaying error component.
    """
    edges = Edges(graph.edges)
    initial = stage(
        restart_weights.join(edges.degrees(), "node", "left").selectExpr(
            "node",
            "restart AS visits",
            f"coalesce({DAMPING}D / degree, 0) AS passed_on",
        ),
        started=F.sum("visits"),
    )
    if not initial.figures["started"]:
        return initial.rows.select("node", F.lit(0.0).alias("score"))

    def propagate_visits(
        state: DataFrame, attach: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        contributions = attach(state.selectExpr("node", "visits * passed_on AS visits"))
        return contributions.selectExpr(
            "dst AS node", "visits", "0D AS passed_on"
        ).unionByName(initial.rows)

    aggregates = [
        F.sum("visits").alias("visits"),
        F.max("passed_on").alias("passed_on"),
    ]
    change = F.abs(F.col("visits") - F.col("before"))
    metrics = {
        "visits": F.sum("visits"),
        "ended": F.expr(f"sum(visits * IF(passed_on > 0, 1 - {DAMPING}D, 1))"),
        "change": F.sum(change),
        "worst_change": F.max(F.try_divide(change, "visits")),
    }
    latest, state = None, initial.rows
    with edges.kept_by_source() as attach:
        while True:
            previous_visits = state.selectExpr("node", "visits AS before")
            for _ in range(_STEPS_PER_JOB - 1):
                state = propagate_visits(state, attach).groupBy("node").agg(*aggregates)
            combined = propagate_visits(state, attach).unionByName(
                previous_visits, allowMissingColumns=True
            )
            comparison = combined.groupBy("node").agg(
                *aggregates, F.max("before").alias("before")
            )
            previous, latest = latest, stage(comparison, **metrics)
            if previous:
                previous.discard()
            if _ERROR_PER_CHANGE * measure_change(latest.figures) <= tolerance:
                score = F.col("visits") / latest.figures["visits"]
                return latest.rows.select("node", score.alias("score"))
            scale = initial.figures["started"] / latest.figures["ended"]
            state = latest.rows.withColumn("visits", F.col("visits") * scale)
