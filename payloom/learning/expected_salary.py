"""Estimate expected salaries by least-squares regression of log salary on country, department and hire date.

A single aggregation reduces employees to sufficient statistics per (country, department) cell. The cells
stay in a DataFrame regardless of cardinality. The conjugate gradient method removes both fixed effects from
the hire day `x` and the log salary `y`, and the slope is fitted on the residuals (Frisch-Waugh). The solver
is matrix-free and finds the unique fitted values even when the effects are not identifiable.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns
from payloom.models.staging import StagedTables
from payloom.operators.joins import join_on, lookup
from payloom.operators.skew import is_small
from payloom.sources.scratch import Workspace, materialize

_CATEGORIES = ["country_code", "department"]
_VARIABLES = ("x", "y")
_TOLERANCE = 1e-12


def fit_salary_model(employees: DataFrame) -> tuple[DataFrame, float]:
    """Fit the model and return an `intercept` per country and department, and the slope per hire day."""
    hire_day = F.unix_date("hire_date")
    log_salary = F.log("salary_usd")
    cells = employees.groupBy(*_CATEGORIES).agg(
        F.count("*").alias("n"),
        F.avg(hire_day).alias("mean_x"),
        F.avg(log_salary).alias("mean_y"),
        F.regr_sxx(log_salary, hire_day).alias("within_x"),
        F.regr_sxy(log_salary, hire_day).alias("within_y"),
    )
    with Workspace(employees.sparkSession) as work:
        cells, squared_norms = work.store_measured(
            cells, _inner_products("mean", "mean")
        )
        thresholds = _TOLERANCE**2 * np.array(squared_norms)
        cells = _remove_fixed_effects(work, cells, thresholds)
        between_terms = {
            name: F.col("n") * F.col("rest_x") * F.col(f"rest_{name}")
            for name in _VARIABLES
        }
        product_sums = (
            F.sum(F.col(f"within_{name}") + between_terms[name]) for name in _VARIABLES
        )
        sxx, sxy = cells.agg(*product_sums).first()
        slope = sxy / sxx if (sxx or 0) > 1e6 * thresholds[0] else 0.0
        fitted_x, fitted_y = (
            F.col(f"mean_{name}") - F.col(f"rest_{name}") for name in _VARIABLES
        )
        intercept = (fitted_y - slope * fitted_x).alias("intercept")
        return materialize(cells.select(*_CATEGORIES, intercept)), slope


def _remove_fixed_effects(
    work: Workspace, cells: DataFrame, thresholds: np.ndarray
) -> DataFrame:
    """Add `rest_<variable>`, the residual after removing country and department fixed effects.

    Country effects are removed exactly by demeaning. Each iteration then computes the mean residual per
    department (`shift`), demeans it by country (`turn`) and uses it to update the search direction (`way`).
    The iteration count is roughly bounded by the number of countries or departments, whichever is smaller,
    and only a few iterations are needed when the two are independent.
    """
    with_means = partial(_with_category_means, in_one_task=is_small(cells))
    cells = with_means(cells, "country_code", "mean", "level")
    cells = _with_variable_columns(
        _with_variable_columns(cells, "rest", lambda of, _: of("mean") - of("level")),
        "way",
        lambda *_: F.lit(0.0),
    )
    prev_sq_norm = np.full(len(_VARIABLES), np.inf)
    while True:
        shifts = with_means(cells, "department", "rest", "shift")
        shifts = with_means(shifts, "country_code", "shift", "level")
        demeaned = _with_variable_columns(
            shifts, "turn", lambda of, _: of("shift") - of("level")
        )
        pairs = (("shift", "shift"), ("turn", "turn"), ("turn", "way"), ("way", "way"))
        cells, products = work.store_measured(
            demeaned, F.array(*(_inner_products(*pair) for pair in pairs))
        )
        sq_norm, update_sq_norm, cross_term, direction_sq_norm = np.array(products)
        unconverged = sq_norm > thresholds
        if not unconverged.any():
            return cells
        beta = np.where(unconverged, sq_norm / prev_sq_norm, 0)
        alpha = (
            unconverged
            * sq_norm
            / np.where(
                unconverged,
                update_sq_norm + 2 * beta * cross_term + beta**2 * direction_sq_norm,
                1,
            )
        )
        cells = _with_variable_columns(
            cells, "way", lambda of, index: of("turn") + of("way") * float(beta[index])
        )
        cells = _with_variable_columns(
            cells,
            "rest",
            lambda of, index: of("rest") - of("way") * float(alpha[index]),
        )
        prev_sq_norm = np.where(unconverged, sq_norm, np.inf)


def _with_variable_columns(
    cells: DataFrame,
    role: str,
    build_expr: Callable[[Callable[[str], Column], int], Column],
) -> DataFrame:
    """Add or replace the `<role>_<variable>` column for each variable.

    `build_expr` receives a getter that resolves the variable's columns by prefix, and the variable's index.
    """

    def make_column_getter(name: str) -> Callable[[str], Column]:
        return lambda prefix: F.col(f"{prefix}_{name}")

    exprs = {
        f"{role}_{name}": build_expr(make_column_getter(name), i)
        for i, name in enumerate(_VARIABLES)
    }
    return cells.withColumns(exprs)


def _with_category_means(
    cells: DataFrame, category: str, of: str, role: str, in_one_task: bool
) -> DataFrame:
    """Add `<role>_<variable>`, the weighted mean of `<of>_<variable>` for each level of `category`.

    For inputs known to be small, `in_one_task` coalesces to a single partition to avoid a shuffle.
    """
    sums = {
        f"{role}_{name}": F.sum(F.col("n") * F.col(f"{of}_{name}"))
        for name in _VARIABLES
    }
    if in_one_task:
        window = Window.partitionBy(category)
        means = {
            name: total.over(window) / F.sum("n").over(window)
            for name, total in sums.items()
        }
        return cells.coalesce(1).withColumns(means)
    means = cells.groupBy(category).agg(
        *alias_columns({name: sums[name] / F.sum("n") for name in sums})
    )
    return join_on(cells.drop(*sums), means, [category], null_safe=True)


def _inner_products(left: str, right: str) -> Column:
    """Return each variable's inner product of its `left` and `right` columns, weighted by employee count."""
    terms = (
        F.col("n") * F.col(f"{left}_{name}") * F.col(f"{right}_{name}")
        for name in _VARIABLES
    )
    return F.array(*(F.zeroifnull(F.sum(term)) for term in terms))


def compare_with_expected(employees: DataFrame) -> DataFrame:
    """Return distinct salary records with the expected salary and the actual-to-expected ratio."""
    salaries = (
        employees.filter("salary_usd > 0 AND hire_date IS NOT NULL")
        .select("employee_id", *_CATEGORIES, "hire_date", "salary_usd")
        .distinct()
    )
    intercepts, slope = fit_salary_model(salaries)
    expected = F.exp(F.col("intercept") + slope * F.unix_date("hire_date"))
    return lookup(
        salaries, intercepts, _CATEGORIES, null_safe=True, keyed_like=employees
    ).select(
        *salaries.columns,
        expected.alias("expected_salary_usd"),
        (F.col("salary_usd") / expected).alias("pay_ratio"),
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected salaries for employees in the full load."""
    return compare_with_expected(StagedTables(spark, data_dir).employees)
