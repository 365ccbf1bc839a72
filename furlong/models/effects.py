"""Estimate the effect of each horse, jockey and trainer, controlling for the other two.

This is a ridge regression with one coefficient per name. There are too many coefficients for MLlib, which
keeps them all on one machine, so they are stored in a DataFrame and the normal equations are solved by the
conjugate gradient method with a diagonal preconditioner. Only dot products are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from furlong.analytics.facts import compute_place_counts, starts
from furlong.operators.balance import skew_join
from furlong.sources.scratch import checkpoint, stage_with_metrics

ROLES = ["horse", "jockey", "trainer"]

_MAX_ITERATIONS = 500

# The dot products each iteration needs: r is the residual, z the preconditioned residual, p the search direction
# and q the matrix-vector product for p.
_DOT_PRODUCTS = {
    "rr": "sum(residual * residual)",
    "rz": "sum(residual * residual / diagonal)",
    "pq": "sum(direction * product)",
    "zq": "sum(residual * product / diagonal)",
    "qq": "sum(product * product / diagonal)",
}


def _aggregate_teams(horse_results: DataFrame) -> DataFrame:
    """Count the starts and sum ``result - 0.5`` as ``excess`` for each (horse, jockey, trainer) combination.

    A result is the fraction of the other placed runners that were beaten, with ties counting as half.
    """
    runners = starts(horse_results)
    place_counts = compute_place_counts(runners).filter("ahead + tied + behind > 1")
    return (
        skew_join(runners.dropna(subset=ROLES), place_counts, ["race_id", "place"])
        .groupBy(*ROLES)
        .agg(
            expr("count(*) AS starts"),
            expr("sum((behind - ahead) / (ahead + tied + behind - 1) / 2) AS excess"),
        )
    )


def _with_matrix_product(
    solver_state: DataFrame, teams: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``: the matrix of the normal equations times ``direction``."""
    for role in ROLES:
        directions = solver_state.filter(f"role = '{role}'").selectExpr(
            f"name AS {role}", f"direction AS of_{role}"
        )
        teams = skew_join(teams, directions, role)
    totals = (
        teams.selectExpr(
            *ROLES, "starts * (of_horse + of_jockey + of_trainer) AS fitted"
        )
        .unpivot("fitted", ROLES, "role", "name")
        .groupBy("role", "name")
        .agg(F.sum("fitted").alias("product"))
    )
    penalised = col("product") + penalty * col("direction")
    return solver_state.join(totals, ["role", "name"]).withColumn("product", penalised)


def connection_effects(
    horse_results: DataFrame, penalty: float = 20.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``starts`` and ``merit`` (1 plus the estimated effect on results) for each role and name.

    ``penalty`` is the L2 regularisation strength, equivalent to adding that many average starts. It is also a lower
    bound on the system's eigenvalues, so a residual norm below ``penalty * tolerance`` guarantees that every merit
    is within ``tolerance`` of the exact solution.
    """
    teams = checkpoint(_aggregate_teams(horse_results))
    solver_state = (
        teams.unpivot(["starts", "excess"], ROLES, "role", "name")
        .groupBy("role", "name")
        .agg(expr("sum(starts) AS starts"), expr("sum(excess) AS residual"))
        .selectExpr(
            "*",
            "0D AS effect",
            f"starts + {penalty!r}D AS diagonal",
            "residual / diagonal AS direction",
        )
    )
    dot_products = {
        name: expr(f"coalesce({sum_expr}, 0D)")
        for name, sum_expr in _DOT_PRODUCTS.items()
    }
    for _ in range(_MAX_ITERATIONS):
        solver_state, dot = stage_with_metrics(
            _with_matrix_product(solver_state, teams, penalty), **dot_products
        )
        if math.sqrt(dot["rr"]) <= penalty * tolerance:
            return solver_state.selectExpr(
                "role", "name", "starts", "1 + effect AS merit"
            )
        step = dot["rz"] / dot["pq"]
        # Derive the next residual's norm from this pass's dot products to avoid a second pass.
        momentum = (dot["rz"] - 2 * step * dot["zq"] + step**2 * dot["qq"]) / dot["rz"]
        residual = f"(residual - {step!r}D * product)"
        solver_state = solver_state.selectExpr(
            "* EXCEPT (effect, residual, direction, product)",
            f"effect + {step!r}D * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / diagonal + {momentum!r}D * direction AS direction",
        )
    raise ArithmeticError(
        f"The effects did not converge in {_MAX_ITERATIONS} iterations"
    )
