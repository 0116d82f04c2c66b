"""Sampling documents so that sources, languages and topics get target shares of the tokens.

Iterative proportional fitting: tokens are summed per cell (source, language, topic), and the
cells are scaled to the target shares of one column after the other until all shares hold. How
much a cell was scaled is the relative chance of its documents. The size of the mix is given as a
share of all tokens. A cell too small for its part keeps all its documents, and others with the same
source, language or topic make up for it. Everything is made of DataFrame operations on the small
table of cells; the documents are read once to fill it and once to draw.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.llm.common import free_name, stored

KEPT_SHARE = 0.65


def vocabulary_topic(text: Column, topics: int = 8) -> Column:
    """A topic number from the vocabulary of a text: the smallest hash over all its words.

    Two texts share that hash with the chance that their vocabularies overlap, so texts about the
    same things gather in a topic. Null texts have no topic.
    """
    words = F.transform(F.split(F.lower(text), " "), lambda w: F.xxhash64(w))
    return F.pmod(F.xxhash64(F.array_min(words)), F.lit(topics)).cast("int")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at about four bytes each; 0 for null."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("double")


def fill_factor(table: DataFrame, wanted: str, limit: str, total: float) -> float:
    """The factor by which ``wanted`` must grow so that, cut to ``limit`` in each row, it adds up to ``total``."""
    factor = 0.0
    while True:
        full = F.lit(factor) * F.col(wanted) >= F.col(limit)
        filled, rest = table.agg(F.sum(F.when(full, F.col(limit))), F.sum(F.when(~full, F.col(wanted)))).first()
        grown = (total - (filled or 0.0)) / rest if rest else factor
        if grown <= factor * (1 + 1e-9):
            return factor
        factor = grown


def tempered_shares(cells: DataFrame, column: str, power: float, kept: float) -> DataFrame:
    """Target shares of the values of ``column`` in a mix of ``kept`` tokens: their present shares raised to ``power``.

    Powers below 1 give small sources more weight than they have, but no more than all their tokens.
    """
    sums = stored(cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens")).withColumn("t", F.pow("tokens", F.lit(power))))
    factor = fill_factor(sums, "t", "tokens", kept)
    return sums.select("value", (F.least(F.lit(factor) * F.col("t"), "tokens") / F.lit(kept or 1.0)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], kept: float, tolerance: float = 1e-4, max_sweeps: int = 50) -> DataFrame:
    """``cells`` (columns of ``targets`` and ``tokens``) with ``fitted``, their share of a mix of ``kept`` tokens.

    ``targets`` has a table (``value``, ``share``) for each column. A value without a target gets
    nothing, and targets of values that no cell has are shared out among the others. A sweep cuts
    cells to the tokens they have and fits every column once; sweeps end when no share is off by more than ``tolerance``, or after ``max_sweeps`` if the
    targets contradict each other.
    """
    most = F.col("tokens") / F.lit(kept or 1.0)
    state = cells.withColumn("fitted", most)
    names = []
    for column, table in targets.items():
        names.append(free_name(state, f"target_{column}"))
        shares = table.select(F.col("value").alias("v"), F.col("share").alias(names[-1]))
        state = state.join(shares, F.col(column).eqNullSafe(F.col("v")), "left").drop("v").fillna(0.0, [names[-1]])
    state = stored(state)
    for _ in range(max_sweeps):
        errors = []
        state = state.withColumn("fitted", F.least("fitted", most))
        for i, (column, target) in enumerate(zip(targets, names, strict=True)):
            held = F.sum("fitted").over(Window.partitionBy(column))
            state = state.withColumn("held", held)
            errors.append(f"error{i}")
            state = state.withColumn(errors[-1], F.abs(F.col("held") - F.col(target)))
            scaled = F.when(F.col("held") > 0, F.col("fitted") * F.col(target) / F.col("held")).otherwise(0.0)
            state = state.withColumn("fitted", scaled).drop("held")
        state = stored(state)
        worst = state.agg(F.max(F.greatest(*errors, F.lit(0.0)))).first()[0]
        state = state.drop(*errors)
        if worst is None or worst <= tolerance:
            break
    return state.drop(*names)


def sampling_rates(
    docs: DataFrame, columns: list[str], tokens: str, power: float = 0.75, share: float = KEPT_SHARE, targets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """``columns`` and ``probability`` for each combination of their values in ``docs``.

    ``targets`` gives the wanted shares (``value``, ``share``) of some columns; the others get
    their present shares raised to ``power``.
    The documents drawn hold about ``share`` of all tokens, however small the smallest cell is.
    Cells without tokens have probability 0.
    """
    cells = stored(docs.groupBy(*columns).agg(F.sum(tokens).alias("tokens")))
    kept = share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    given = targets or {}
    wanted = {c: given[c] if c in given else tempered_shares(cells, c, power, kept) for c in columns}
    fitted = rake(cells, wanted, kept)
    factor = fill_factor(fitted, "fitted", "tokens", kept)
    rate = F.when(F.col("tokens") > 0, F.least(F.lit(factor) * F.col("fitted") / F.col("tokens"), F.lit(1.0))).otherwise(0.0)
    return fitted.select(*columns, rate.alias("probability"))


def draw(key: Column) -> Column:
    """A number from 0 to 1 (excluded) that depends on the key only, so that a sample can be repeated."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("draw")), 11) / F.lit(float(1 << 53))


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    language: str = "lang",
    power: float = 0.75,
    share: float = KEPT_SHARE,
    targets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """``docs`` with columns ``topic``, ``tokens``, ``probability`` and ``sampled``.

    The sampled rows hold about ``share`` of all tokens. ``targets`` maps ``source`` and ``language``
    to tables (``value``, ``share``) of wanted shares; without one, small groups get somewhat more than
    they have. Names that are taken get underscores. Nulls in source, language or topic are a group of
    their own. Rows are drawn by their key, so rows with equal keys in one cell are drawn together.
    """
    topic, tokens, probability, sampled = (free_name(docs, n) for n in ("topic", "tokens", "probability", "sampled"))
    marked = docs.withColumns({topic: vocabulary_topic(docs[text]), tokens: estimated_tokens(docs[text])})
    columns = [source, language, topic]
    names = [free_name(marked, f"cell_{i}") for i in range(len(columns))]
    rates = sampling_rates(marked, columns, tokens, power, share, targets).toDF(*names, probability)
    same = [marked[c].eqNullSafe(F.col(n)) for c, n in zip(columns, names, strict=True)]
    joined = marked.join(rates, same[0] & same[1] & same[2])
    return joined.withColumn(sampled, draw(docs[key]) < F.col(probability)).select(*docs.columns, topic, tokens, probability, sampled)


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows that :func:`mix` draws, with their own columns."""
    mixed = mix(docs, **options)
    return mixed.where(F.col(mixed.columns[-1])).select(*docs.columns)
