"""The fitted preprocessor: frozen scaler statistics and one-hot vocabulary.

Fitting is an eager job (statistics and vocabulary are small and reach the
driver); applying is one lazy projection, rendered as Spark SQL so it can be
saved inside a ``PipelineModel`` as a ``SQLTransformer`` with no custom
persistence. The projection reads raw export rows: it parses the text
charges, turns NaN into NULL, scales numerics (a NULL becomes 0.0, the
training mean) and writes drop-first indicators. In strict mode a value
outside the vocabulary raises; in lenient mode it encodes as all zeros, like
the dropped category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.names import quote_id, quote_text
from attrition.functions.parsing import PLAIN_NUMBER
from attrition.operators.roles import DEFAULT_ROLES, ColumnRoles
from attrition.operators.scaler import fit_scaler, scaler_state
from attrition.operators.vocabulary import collect_vocabulary, fit_vocabulary

STATE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("dropped", T.BooleanType(), True),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("is_null", T.BooleanType(), True),
        T.StructField("col_order", T.IntegerType(), True),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("source_column", T.StringType(), False),
    ]
)


def model_column(i: int) -> str:
    """Positional name of the i-th (1-based) feature inside a saved model."""
    return f"__feature_{i:04d}"


@dataclass
class Preprocessor:
    """Frozen preprocessing state; see the module docstring."""

    scales: list[tuple[str, float | None, float]]
    categories: list[dict]
    categorical_columns: list[str]
    roles: ColumnRoles = field(default_factory=lambda: DEFAULT_ROLES)

    # ---- fitting -------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> "Preprocessor":
        """Fit on the rows of ``train`` only (a clean set)."""
        sources = {f: roles.numeric_source(f) for f in roles.numeric}
        state = scaler_state(fit_scaler(train, sources))
        columns = roles.categorical([c for c in train.columns if c not in (roles.parsed_name, "label", "split")])
        vocab = collect_vocabulary(fit_vocabulary(train, columns))
        fitted = cls([(f, *state[f]) for f in roles.numeric], vocab, columns, roles)
        fitted.check_names()
        return fitted

    def check_names(self) -> None:
        """Fail when two output features get the same name.

        ``<column>_<value>`` can coincide across columns (column ``x`` with
        value ``a_b`` and column ``x_a`` with value ``b``), which would make
        the manifest ambiguous.
        """
        seen: dict[str, int] = {}
        for position, name, _, _ in self.manifest():
            if name in seen:
                raise ValueError(f"features {seen[name]} and {position} are both named {name!r}")
            seen[name] = position

    # ---- state as rows -------------------------------------------------
    def state_rows(self) -> list[tuple]:
        rows = [("scale", f, None, None, None, m, s, None, None) for f, m, s in self.scales]
        rows += [
            ("category", c["column_name"], c["value"], c["position"], c["dropped"], None, None, c["is_null"],
             c["col_order"])
            for c in self.categories
        ]
        return rows

    def state_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.state_rows(), STATE_SCHEMA)

    @classmethod
    def from_state(cls, state: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> "Preprocessor":
        rows = [r.asDict() for r in state.collect()]
        scales_by = {r["column_name"]: (r["mean"], r["scale"]) for r in rows if r["kind"] == "scale"}
        scales = [(f, *scales_by[f]) for f in roles.numeric if f in scales_by]
        cats = sorted(
            (
                {k: r[k] for k in ("column_name", "value", "position", "dropped", "is_null", "col_order")}
                | {"feature_name": None if r["dropped"] else f"{r['column_name']}_{r['value']}"}
                for r in rows
                if r["kind"] == "category"
            ),
            key=lambda r: (r["col_order"], r["position"]),
        )
        columns = []
        for c in cats:
            if c["column_name"] not in columns:
                columns.append(c["column_name"])
        return cls(scales, cats, columns, roles)

    # ---- manifest ------------------------------------------------------
    def manifest(self) -> list[tuple[int, str, str, str]]:
        """Output features: numerics first, then kept categories in vocabulary order."""
        out = [(i, f, "numeric", f) for i, (f, _, _) in enumerate(self.scales, start=1)]
        for c in self.categories:
            if not c["dropped"]:
                out.append((len(out) + 1, c["feature_name"], "indicator", c["column_name"]))
        return out

    def manifest_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.manifest(), MANIFEST_SCHEMA)

    @property
    def feature_names(self) -> list[str]:
        return [m[1] for m in self.manifest()]

    # ---- rendering -----------------------------------------------------
    def _numeric_sql(self, feature: str, mean: float | None, scale: float) -> str:
        src = quote_id(feature)
        if feature == self.roles.text_numeric:
            pattern = PLAIN_NUMBER.replace("'", "")
            x = (
                f"coalesce(CASE WHEN {src} RLIKE r'{pattern}' "
                f"THEN try_cast(regexp_extract({src}, r'{pattern}', 1) AS DOUBLE) END, 0.0D)"
            )
        else:
            x = f"CASE WHEN isnan(CAST({src} AS DOUBLE)) THEN NULL ELSE CAST({src} AS DOUBLE) END"
        if mean is None:
            return "0.0D"
        return f"coalesce(({x} - {float(mean)!r}D) / {float(scale)!r}D, 0.0D)"

    def _indicator_sql(self, cat: dict) -> str:
        src = quote_id(cat["column_name"])
        if cat["is_null"]:
            return f"CASE WHEN {src} IS NULL THEN 1.0D ELSE 0.0D END"
        return f"CASE WHEN CAST({src} AS STRING) = {quote_text(cat['value'])} THEN 1.0D ELSE 0.0D END"

    def _known_sql(self) -> str:
        """True for rows whose categories are all known; raises for others."""
        checks = []
        for column in self.categorical_columns:
            known = [c for c in self.categories if c["column_name"] == column]
            src = quote_id(column)
            texts = [quote_text(c["value"]) for c in known if not c["is_null"]]
            has_null = any(c["is_null"] for c in known)
            parts = [] if has_null else [f"{src} IS NULL"]
            if texts:
                parts.append(f"({src} IS NOT NULL AND CAST({src} AS STRING) NOT IN ({', '.join(texts)}))")
            else:
                parts.append(f"{src} IS NOT NULL")
            message = f"concat('unseen category in ' , {quote_text(column)}, ': ', coalesce(CAST({src} AS STRING), 'nan'))"
            checks.append(f"WHEN {' OR '.join(parts)} THEN raise_error({message})")
        return f"CASE {' '.join(checks)} ELSE true END" if checks else "true"

    def feature_sql(self) -> list[str]:
        """One SQL expression per manifest feature, in manifest order."""
        exprs = [self._numeric_sql(f, m, s) for f, m, s in self.scales]
        exprs += [self._indicator_sql(c) for c in self.categories if not c["dropped"]]
        return exprs

    def transform(self, df: DataFrame, strict: bool, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns, then one double per feature under its positional name.

        Manifest names can differ only in case (``Partner_Yes`` and
        ``Partner_yes``), which Spark's case-insensitive resolution cannot
        hold as two columns, so wide frames use ``model_column`` names and
        the manifest maps them to feature names. In strict mode the check is a
        filter, so it runs whichever of the columns are read.
        """
        if strict:
            df = df.where(self._known_sql())
        named = [f"{e} AS {model_column(i)}" for i, e in enumerate(self.feature_sql(), start=1)]
        return df.selectExpr(*[quote_id(k) for k in keep], *named)

    def model_statement(self, strict: bool = False) -> str:
        """A ``SQLTransformer`` statement adding positional feature columns."""
        named = [f"{e} AS {model_column(i)}" for i, e in enumerate(self.feature_sql(), start=1)]
        return "SELECT *, " + ", ".join(named) + " FROM __THIS__" + (f" WHERE {self._known_sql()}" if strict else "")


def to_long(wide: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot positional feature columns to ``keys..., feature, value`` with manifest names."""
    cells = [
        F.struct(F.lit(f).alias("feature"), F.col(model_column(i)).alias("value"))
        for i, f in enumerate(features, start=1)
    ]
    return wide.select(*[F.col(quote_id(k)) for k in keys], F.inline(F.array(*cells)))
