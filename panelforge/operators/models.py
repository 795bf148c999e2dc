"""Panel regressions with absorbed unit and period effects, as Spark aggregates.

The design follows the Frisch-Waugh-Lovell theorem.  Every model column is
demeaned within units (a window partitioned by unit), and the unit-demeaned
period indicators are then projected out.  That second step needs only a
(T-1) x (T-1) cross-product matrix, so the two-way demeaning is exact on
unbalanced panels without iterating.  The demeaned sample is checkpointed
once; after that every estimator is

* one aggregate of column cross-products (a k x k matrix reaches the driver),
* a small linear solve on the driver, and
* for clustered errors, one ``groupBy(cluster)`` of regressor x residual
  sums followed by one aggregate of their outer products.

Coefficients go back to the executors as literals inside column
expressions, so residuals and scores are computed where the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.distributions import chi2_upper, f_upper, t_two_sided
from panelforge.session import materialize

COEF_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def _t(c: str) -> str:
    return f"{c}__t"


def _num(v) -> float | None:
    """A finite float, or None for NULL, NaN and infinities."""
    if v is None:
        return None
    v = float(v)
    return v if np.isfinite(v) else None


def model_rows(
    panel: DataFrame,
    cols: Sequence[str],
    unit: str = "msoa_code",
    time: str = "year",
    cluster: str = "la_code",
    log_outcome: str | None = None,
) -> DataFrame:
    """Rows complete in the model columns, unit, period and cluster.

    With ``log_outcome`` the named column must be positive and is replaced
    by its natural log.  Repeated rows stay and count separately.
    """
    need = list(dict.fromkeys([unit, time, cluster, *cols]))
    rows = panel.select(*need).dropna(subset=need)
    if log_outcome is not None:
        rows = rows.where(F.col(log_outcome) > 0).withColumn(log_outcome, F.log(log_outcome))
    return rows


@dataclass
class Absorbed:
    """A checkpointed model sample with effect-free copies of its columns.

    ``df`` holds the unit, period and cluster keys, the raw columns and a
    ``<col>__t`` column per model column with both effects removed.
    """

    df: DataFrame
    cols: list[str]
    unit: str
    time: str
    cluster: str
    N: int
    U: int
    T: int
    G: int
    levels: list
    raw_ss: dict
    period_rank: int
    """Period indicators that the unit effects leave independent: T - 1 in a connected panel."""

    @property
    def D(self) -> int:
        return self.U + self.period_rank

    def tilde(self, c: str) -> Column:
        return F.col(_t(c))


def absorb_effects(
    rows: DataFrame,
    cols: Sequence[str],
    unit: str = "msoa_code",
    time: str = "year",
    cluster: str = "la_code",
    extra_dummies: dict[str, Column] | None = None,
) -> Absorbed:
    """Remove unit and period effects from ``cols`` (and ``extra_dummies``).

    ``extra_dummies`` adds derived columns (for example year interactions)
    before demeaning.  The result is checkpointed to the shared folder.
    """
    cols = list(cols)
    base = rows
    for name, expr in (extra_dummies or {}).items():
        base = base.withColumn(name, expr)
        cols.append(name)
    base = materialize(base)
    levels = sorted(r[0] for r in base.select(time).distinct().collect())
    dummies = [f"_d{i}" for i in range(1, len(levels))]
    for name, lvl in zip(dummies, levels[1:]):
        base = base.withColumn(name, (F.col(time) == F.lit(lvl)).cast("double"))
    w = Window.partitionBy(unit)
    demeaned = base.select(
        unit, time, cluster, *cols,
        *[(F.col(c) - F.avg(c).over(w)).alias(f"{c}__u") for c in cols],
        *[(F.col(d) - F.avg(d).over(w)).alias(f"{d}__u") for d in dummies],
    )
    aggs = [
        F.count(F.lit(1)).alias("_N"),
        F.count_distinct(unit).alias("_U"),
        F.count_distinct(cluster).alias("_G"),
        *[F.var_pop(c).alias(f"v|{c}") for c in cols],
    ]
    for i, a in enumerate(dummies):
        for b in dummies[i:]:
            aggs.append(F.sum(F.col(f"{a}__u") * F.col(f"{b}__u")).alias(f"m|{a}|{b}"))
        for c in cols:
            aggs.append(F.sum(F.col(f"{a}__u") * F.col(f"{c}__u")).alias(f"c|{a}|{c}"))
    st = demeaned.agg(*aggs).first()
    k = len(dummies)
    tilde, rank = {c: F.col(f"{c}__u") for c in cols}, 0
    if k:
        M = np.zeros((k, k))
        for i, a in enumerate(dummies):
            for j in range(i, k):
                M[i, j] = M[j, i] = st[f"m|{a}|{dummies[j]}"] or 0.0
        rank = int(np.linalg.matrix_rank(M, tol=1e-9 * max(M.max(), 1.0)))
        for c in cols:
            rhs = np.array([st[f"c|{a}|{c}"] or 0.0 for a in dummies])
            gamma = np.linalg.lstsq(M, rhs, rcond=None)[0]
            expr = F.col(f"{c}__u")
            for a, g in zip(dummies, gamma):
                expr = expr - F.lit(float(g)) * F.col(f"{a}__u")
            tilde[c] = expr
    out = demeaned.select(unit, time, cluster, *cols, *[tilde[c].alias(_t(c)) for c in cols])
    out = materialize(out)
    raw_ss = {c: (st[f"v|{c}"] or 0.0) * st["_N"] for c in cols}
    return Absorbed(out, cols, unit, time, cluster, st["_N"], st["_U"], len(levels), st["_G"], levels, raw_ss, rank)


def gram(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    """Cross-product matrix sum(a_i * a_j) of the given column expressions, one aggregate."""
    n = len(exprs)
    aggs = []
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.sum(exprs[i] * exprs[j]).alias(f"g{i}_{j}"))
    row = df.agg(*aggs).first()
    A = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            A[i, j] = A[j, i] = row[f"g{i}_{j}"] or 0.0
    return A


def independent(XtX: np.ndarray, order: Sequence[int], tol: float = 1e-9, scale: np.ndarray | None = None) -> list[int]:
    """Greedy choice of linearly independent columns, in ``order``.

    A column is dropped when what is left of it after the columns already
    kept is below ``tol`` times its reference sum of squares.  With absorbed
    effects the reference is the raw centred sum of squares (``scale``), so a
    column the effects explain entirely is dropped too.
    """
    kept: list[int] = []
    for j in order:
        ref = XtX[j, j] if scale is None else max(scale[j], XtX[j, j])
        if ref <= 1e-300 or XtX[j, j] <= tol * ref:
            continue
        if kept:
            K = np.ix_(kept, kept)
            r = XtX[j, j] - XtX[j, kept] @ np.linalg.solve(XtX[K], XtX[kept, j])
        else:
            r = XtX[j, j]
        if r > tol * ref:
            kept.append(j)
    return kept


def _inv(m: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.clip(np.diag(m), 1e-300, None))
    scaled = m / np.outer(d, d)
    return np.linalg.inv(scaled) / np.outer(d, d)


class LinearSystem:
    """Cross products of base columns; regressions on linear combinations of them."""

    def __init__(self, ab: Absorbed, base: Sequence[str]):
        self.ab = ab
        self.base = list(base)
        self.A = gram(ab.df, [ab.tilde(c) for c in self.base])
        self.scale = np.array([ab.raw_ss.get(c, self.A[i, i]) for i, c in enumerate(self.base)])

    def vec(self, name: str) -> np.ndarray:
        v = np.zeros(len(self.base))
        v[self.base.index(name)] = 1.0
        return v

    def fit(self, y: np.ndarray, X: list[np.ndarray]) -> dict:
        """Least squares of y on X (vectors over the base); returns b, rss, XtX."""
        C = np.column_stack(X) if X else np.zeros((len(self.base), 0))
        XtX = C.T @ self.A @ C
        Xty = C.T @ self.A @ y
        yty = float(y @ self.A @ y)
        if C.shape[1] == 0:
            return {"b": np.zeros(0), "rss": yty, "XtX": XtX, "C": C, "yty": yty}
        b = _inv(XtX) @ Xty
        rss = max(yty - float(b @ Xty), 0.0)
        return {"b": b, "rss": rss, "XtX": XtX, "C": C, "yty": yty}

    def expr(self, v: np.ndarray) -> Column:
        """The column expression sum_k v_k * base_k over the effect-free columns."""
        out = F.lit(0.0)
        for coef, name in zip(v, self.base):
            if coef != 0.0:
                out = out + F.lit(float(coef)) * self.ab.tilde(name)
        return out


def cluster_meat(ab: Absorbed, scores: Sequence[Column], resid: Column) -> np.ndarray:
    """sum over clusters of s_g s_g', s_g = sum within cluster of score * residual."""
    k = len(scores)
    e = resid
    per = ab.df.groupBy(ab.cluster).agg(*[F.sum(s * e).alias(f"s{i}") for i, s in enumerate(scores)])
    return gram(per, [F.col(f"s{i}") for i in range(k)])


@dataclass
class Fit:
    terms: list[str]
    kept: list[str]
    coef: dict
    vcov: np.ndarray | None
    se: dict
    df_t: float
    rss: float
    N: int
    k: int


def _coef_rows(fit: Fit) -> list[tuple]:
    rows = []
    for t in fit.terms:
        if t not in fit.kept:
            rows.append((t, None, None, None, None))
            continue
        b, s = _num(fit.coef[t]), _num(fit.se.get(t))
        tv = b / s if b is not None and s is not None and s > 0 else None
        rows.append((t, b, s, tv, t_two_sided(tv, fit.df_t)))
    return rows


def coef_frame(spark, fit: Fit) -> DataFrame:
    return spark.createDataFrame(_coef_rows(fit), COEF_SCHEMA)


def vcov_frame(spark, fit: Fit) -> DataFrame:
    rows = []
    for a in fit.terms:
        for b in fit.terms:
            v = None
            if a in fit.kept and b in fit.kept and fit.vcov is not None:
                v = _num(fit.vcov[fit.kept.index(a), fit.kept.index(b)])
            rows.append((a, b, v))
    return spark.createDataFrame(rows, "term_a string, term_b string, value double")


def fe_ols(ab: Absorbed, y: str, xs: Sequence[str], se: str = "cluster") -> tuple[Fit, LinearSystem]:
    """Least squares of y on xs with both effects absorbed.

    ``se='cluster'``: V = c B (sum_g s_g s_g') B with B = (X'X)^-1,
    c = G/(G-1) (N-1)/(N-K), K = k + T, t-tests on G - 1 degrees of freedom.
    ``se='classical'``: V = RSS / (N - k - D) B, on N - k - D degrees of freedom.
    Collinear regressors are dropped and reported with NULLs.
    """
    xs = list(xs)
    ls = LinearSystem(ab, [y, *xs])
    kept_idx = independent(ls.A, list(range(1, len(xs) + 1)), scale=ls.scale)
    kept = [ls.base[i] for i in kept_idx]
    r = ls.fit(ls.vec(y), [ls.vec(x) for x in kept])
    B = _inv(r["XtX"]) if kept else np.zeros((0, 0))
    k = len(kept)
    if not kept:
        return Fit(xs, [], {}, np.zeros((0, 0)), {}, ab.G - 1, r["rss"], ab.N, 0), ls
    if se == "cluster":
        resid = ls.expr(ls.vec(y) - sum((b * ls.vec(x) for b, x in zip(r["b"], kept)), np.zeros(len(ls.base))))
        meat = cluster_meat(ab, [ab.tilde(x) for x in kept], resid)
        K = k + ab.T
        c = (ab.G / (ab.G - 1)) * ((ab.N - 1) / (ab.N - K)) if ab.G > 1 and ab.N > K else float("nan")
        V = c * B @ meat @ B
        df_t = ab.G - 1
    else:
        dof = ab.N - k - ab.D
        V = (r["rss"] / dof) * B if dof > 0 else B * float("nan")
        df_t = dof
    ses = {x: _num(np.sqrt(V[i, i])) if V[i, i] >= 0 else None for i, x in enumerate(kept)}
    coef = {x: float(b) for x, b in zip(kept, r["b"])}
    return Fit(xs, kept, coef, V, ses, df_t, r["rss"], ab.N, k), ls


def residual_frame(ab: Absorbed, ls: LinearSystem, fit: Fit, y: str) -> DataFrame:
    """Per model row: fitted value (slopes plus both effects) and residual."""
    v = ls.vec(y)
    for x in fit.kept:
        v = v - fit.coef[x] * ls.vec(x)
    e = ls.expr(v)
    return ab.df.select(ab.unit, ab.time, (F.col(y) - e).alias("fitted"), e.alias("residual"))


def fit_stats(ab: Absorbed, ls: LinearSystem, fit: Fit, y: str) -> tuple:
    """(nobs, units, years, clusters, k, rss, rmse, r2, adj_r2, within_r2)."""
    row = ab.df.agg(F.var_pop(y).alias("v")).first()
    tss = (row["v"] or 0.0) * ab.N
    wss = float(ls.A[0, 0])
    rss = fit.rss
    r2 = 1 - rss / tss if tss > 0 else None
    dof = ab.N - fit.k - ab.D
    adj = 1 - (1 - r2) * (ab.N - 1) / dof if r2 is not None and dof > 0 else None
    within = 1 - rss / wss if wss > 0 else None
    rmse = float(np.sqrt(rss / ab.N)) if ab.N else None
    return (ab.N, ab.U, ab.T, ab.G, fit.k, rss, rmse, r2, adj, within)


FIT_STATS_SCHEMA = (
    "nobs bigint, units bigint, years bigint, clusters bigint, k int, rss double, rmse double, "
    "r2 double, adj_r2 double, within_r2 double"
)


@dataclass
class IVResult:
    fit: Fit
    ls: LinearSystem
    instruments: list[str]
    first_stage: dict


def fe_iv(ab: Absorbed, y: str, endog: str, exog: Sequence[str], instruments: Sequence[str]) -> IVResult:
    """Two-stage least squares with both effects absorbed and clustered errors.

    The first stage regresses the endogenous column on the kept instruments
    and the exogenous columns; its fit replaces the endogenous column.
    Residuals use the actual endogenous column; the bread and the cluster
    scores use the fitted one.  Instruments collinear with the exogenous
    columns (given the effects) are dropped.
    """
    exog, instruments = list(exog), list(instruments)
    ls = LinearSystem(ab, [y, endog, *exog, *instruments])
    n_ex = len(exog)
    ex_idx = list(range(2, 2 + n_ex))
    z_idx = list(range(2 + n_ex, len(ls.base)))
    kept = independent(ls.A, ex_idx + z_idx, scale=ls.scale)
    z_kept = [ls.base[i] for i in kept if i in z_idx]
    ex_kept = [ls.base[i] for i in kept if i in ex_idx]
    P = [ls.vec(c) for c in z_kept + ex_kept]
    terms = [endog, *exog]
    if not z_kept or ab.N == 0:
        empty = Fit(terms, [], {}, None, {}, ab.G - 1, float("nan"), ab.N, 0)
        return IVResult(empty, ls, z_kept, {"coef": np.zeros(len(P)), "P": P, "ex_kept": ex_kept})
    fs = ls.fit(ls.vec(endog), P)
    xhat = sum((b * p for b, p in zip(fs["b"], P)), np.zeros(len(ls.base)))
    Xh = [xhat] + [ls.vec(c) for c in ex_kept]
    if float(xhat @ ls.A @ xhat) <= 1e-12 * max(ls.scale[1], 1e-300):
        empty = Fit(terms, [], {}, None, {}, ab.G - 1, float("nan"), ab.N, 0)
        return IVResult(empty, ls, z_kept, {"coef": fs["b"], "P": P, "ex_kept": ex_kept})
    r = ls.fit(ls.vec(y), Xh)
    beta = r["b"]
    resid_v = ls.vec(y) - beta[0] * ls.vec(endog)
    for b, c in zip(beta[1:], ex_kept):
        resid_v = resid_v - b * ls.vec(c)
    B = _inv(r["XtX"])
    meat = cluster_meat(ab, [ls.expr(v) for v in Xh], ls.expr(resid_v))
    k = len(Xh)
    K = k + ab.T
    c = (ab.G / (ab.G - 1)) * ((ab.N - 1) / (ab.N - K)) if ab.G > 1 and ab.N > K else float("nan")
    V = c * B @ meat @ B
    kept_terms = [endog, *ex_kept]
    rss = float(resid_v @ ls.A @ resid_v)
    fit = Fit(
        terms, kept_terms, {t: float(b) for t, b in zip(kept_terms, beta)}, V,
        {t: _num(np.sqrt(V[i, i])) if V[i, i] >= 0 else None for i, t in enumerate(kept_terms)},
        ab.G - 1, rss, ab.N, k,
    )
    return IVResult(fit, ls, z_kept, {"coef": fs["b"], "P": P, "ex_kept": ex_kept})


def first_stage_f(iv: IVResult, endog: str, ab: Absorbed) -> tuple:
    """Classical F of the excluded instruments: (f_stat, df1, df2, p_value)."""
    ls = iv.ls
    ex = iv.first_stage["ex_kept"]
    q = len(iv.instruments)
    r_r = ls.fit(ls.vec(endog), [ls.vec(c) for c in ex])
    r_u = ls.fit(ls.vec(endog), [ls.vec(c) for c in iv.instruments + ex])
    df2 = ab.N - q - len(ex) - ab.D
    f = ((r_r["rss"] - r_u["rss"]) / q) / (r_u["rss"] / df2) if q and df2 > 0 and r_u["rss"] > 0 else None
    f = _num(f)
    return (f, q, df2, f_upper(f, q, df2))


def wu_hausman(iv: IVResult, y: str, endog: str, ab: Absorbed) -> tuple:
    """Control-function test: F of the first-stage residual added to the OLS equation."""
    ls = iv.ls
    ex = iv.first_stage["ex_kept"]
    P = iv.first_stage["P"]
    if not iv.fit.kept:
        return (None, 1, ab.N - len(ex) - 2 - ab.D, None)
    vhat = ls.vec(endog) - sum((b * p for b, p in zip(iv.first_stage["coef"], P)), np.zeros(len(ls.base)))
    X = [ls.vec(endog)] + [ls.vec(c) for c in ex]
    r_r = ls.fit(ls.vec(y), X)
    r_u = ls.fit(ls.vec(y), X + [vhat])
    df2 = ab.N - len(X) - 1 - ab.D
    f = _num((r_r["rss"] - r_u["rss"]) / (r_u["rss"] / df2)) if df2 > 0 and r_u["rss"] > 0 else None
    return (f, 1, df2, f_upper(f, 1, df2))


def vif(ab: Absorbed, xs: Sequence[str]) -> list[tuple]:
    """VIF_j = sum (x_j - mean x_j)^2 x [(X~'X~)^-1]_jj with both effects in the model."""
    xs = list(xs)
    ls = LinearSystem(ab, xs)
    kept_idx = independent(ls.A, list(range(len(xs))), scale=ls.scale)
    kept = [xs[i] for i in kept_idx]
    B = _inv(ls.A[np.ix_(kept_idx, kept_idx)])
    row = ab.df.agg(*[F.var_pop(x).alias(x) for x in xs]).first()
    out = []
    for x in xs:
        if x in kept:
            i = kept.index(x)
            out.append((x, _num(row[x] * ab.N * B[i, i])))
        else:
            out.append((x, None))
    return out


# -- serial correlation -------------------------------------------------------


def global_row_index(df: DataFrame, order: Sequence[str], name: str = "_row") -> DataFrame:
    """Attach a 0-based row number in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted within partitions, checkpointed
    so partition contents are fixed, and each partition's row count (one
    number per partition) gives its offset.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = dict(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(acc)
        acc += counts.get(pid, 0)
    if not offsets:
        return tagged.withColumn(name, F.lit(0).cast("long")).drop("_pid", "_mid")
    off = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, off + pos).drop("_pid", "_mid")


def breusch_godfrey(
    rows: DataFrame,
    y: str,
    xs: Sequence[str],
    unit: str = "msoa_code",
    time: str = "year",
    within_unit: bool = False,
) -> tuple:
    """Breusch-Godfrey LM test after pooled least squares with an intercept.

    Stacked (default): rows sorted by (unit, time); lag j is the residual j
    rows earlier across unit boundaries, 0 before the first row; the order
    p is the fewest rows of any unit.  ``within_unit=True`` lags within each
    unit only and uses p = max(1, fewest rows - 1).  Returns
    (statistic = N R^2, df = p, p_value).
    """
    xs = list(xs)
    one = F.lit(1.0)
    base = materialize(rows.select(unit, time, y, *xs))
    A = gram(base, [one, F.col(y), *[F.col(x) for x in xs]])
    idx = [0] + list(range(2, 2 + len(xs)))
    kept = independent(A, idx)
    b = _inv(A[np.ix_(kept, kept)]) @ A[kept, 1]
    e = F.col(y)
    names = ["_one", y, *xs]
    for coef, i in zip(b, kept):
        e = e - F.lit(float(coef)) * (one if i == 0 else F.col(names[i]))
    res = base.withColumn("_e", e)
    min_rows = res.groupBy(unit).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n")).first()[0]
    N = res.count()
    if not N:
        return (None, 0, None)
    if within_unit:
        p = max(1, min_rows - 1)
        w = Window.partitionBy(unit).orderBy(time, y, *xs)
        lagged = res
        for j in range(1, p + 1):
            lagged = lagged.withColumn(f"_lag{j}", F.coalesce(F.lag("_e", j).over(w), F.lit(0.0)))
    else:
        p = min_rows
        indexed = global_row_index(res, [unit, time, y, *xs])
        lagged = indexed
        for j in range(1, p + 1):
            shifted = indexed.select((F.col("_row") + j).alias("_row"), F.col("_e").alias(f"_lag{j}"))
            lagged = lagged.join(shifted, "_row", "left")
        lagged = lagged.fillna(0.0, subset=[f"_lag{j}" for j in range(1, p + 1)])
    lag_cols = [F.col(f"_lag{j}") for j in range(1, p + 1)]
    regs = [one, *[F.col(x) for x in xs], *lag_cols]
    A2 = gram(lagged, [F.col("_e"), *regs])
    kept2 = independent(A2, list(range(1, len(regs) + 1)))
    XtX = A2[np.ix_(kept2, kept2)]
    Xty = A2[kept2, 0]
    g = _inv(XtX) @ Xty
    rss = float(A2[0, 0] - g @ Xty)
    sums = lagged.agg(F.sum("_e"), F.sum(F.col("_e") * F.col("_e"))).first()
    tss = float(sums[1] - sums[0] ** 2 / N)
    if N == 0 or tss <= 0:
        return (None, int(p or 0), None)
    stat = N * (1 - rss / tss)
    return (float(stat), int(p), chi2_upper(stat, p))
