"""Temperature mixing of sources, in DataFrame operations alone.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 leaves the shares as
they are, and 0 makes all sources equal. The exponent is found by bisection. Each source then fills its
part of the token budget by going through its blocks of documents in a seeded order, a new one for
every epoch, and stops with the document that reaches the budget.

A null source is a source of its own, and a source without tokens gets no weight and gives no rows.
Rows that are equal in id, source and text are drawn together. The draw depends on the rows and the
seed alone, not on their order or partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ratecast.llm.documents import packed, unpack_rows, text_or_empty, word_count
from ratecast.operators.lookups import lookup
from ratecast.operators.running_totals import exclusive_running_total
from ratecast.sources.workspace import checkpoint

# One job tries all midpoints that this many halvings could reach, so that few jobs are needed.
HALVINGS_PER_JOB = 6
BISECTION_JOBS = 5
# The order in which an epoch visits documents, from coarse to fine. A stretch is 1/4096 of the blocks.
EPOCH_SORT_KEYS = ("stretch", "block_rank", "doc_rank")


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should look like.

    The weights are flattened until their entropy is ``entropy_share`` of that of equal weights, but
    no further than repeats any source ``max_epochs`` times. The mix holds ``budget_share`` times the
    corpus's tokens. A block has ``block_docs`` documents on average.
    """

    entropy_share: float = 0.95
    max_epochs: float = 2.0
    budget_share: float = 1.0
    block_docs: int = 128
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must lie between 0 and max_epochs times the corpus."
            )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row per draw of a document. Only counts are shuffled; the texts stay where they lie.

    ``tokens`` measures a document, by default in words; null or negative counts as 0. The rows gain
    ``n_tokens``, ``source_weight``, ``epoch`` and ``position``. Sorting by ``position``, which runs
    from 0 to 1 in every source, interleaves the blocks of all sources evenly.
    """
    rows = _with_token_counts(docs, tokens)
    draws = lookup(rows, plan_mixture(docs, mixture, tokens), ["origin"])
    draws = _with_epoch_order(
        draws.withColumn("epoch", expr("explode(sequence(0, full_epochs))")),
        mixture.seed,
    )
    drawn = draws.filter(
        expr("epoch < full_epochs") | (struct(*EPOCH_SORT_KEYS) <= col("last_draw"))
    )

    def progress(rank: str) -> Column:
        return coalesce(col(rank) / 2.0**64 + 0.5, lit(0.0))

    position = (col("epoch") + progress("block_rank")) / (
        col("full_epochs") + progress("last_draw.block_rank")
    )
    return unpack_rows(
        drawn,
        n_tokens=col("n_tokens"),
        source_weight=col("weight"),
        epoch=col("epoch"),
        position=position,
    )


def plan_mixture(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Per source that has tokens: its ``weight`` and ``budget``, the ``exponent``, and where its draw ends."""
    sizes = checkpoint(_with_token_counts(docs, tokens).drop("row"))
    blocks = ceil(count("*") / mixture.block_docs)
    sources = checkpoint(
        sizes.groupBy("origin")
        .agg(F.sum("n_tokens").alias("tokens"), blocks.alias("blocks"))
        .filter("tokens > 0")
    )
    budget = mixture.budget_share * (sources.agg(F.sum("tokens")).first()[0] or 0)
    exponent = _bisect_exponent(sources, budget, mixture)
    flattened = F.pow("tokens", lit(exponent))
    weights = checkpoint(
        sources.withColumn("exponent", lit(exponent))
        .withColumn("weight", flattened / lit(sources.agg(F.sum(flattened)).first()[0]))
        .withColumn("budget", F.round(col("weight") * budget).cast("long"))
        .withColumn("full_epochs", expr("CAST(budget DIV tokens AS INT)"))
    )
    return checkpoint(
        weights.join(
            _find_epoch_cutoffs(sizes, weights, mixture.seed), "origin", "left"
        )
    )


def _with_token_counts(docs: DataFrame, tokens: Column | None) -> DataFrame:
    """Packed rows with their size. The source is wrapped in a struct, so that null joins like any value."""
    size = greatest((word_count() if tokens is None else tokens).cast("long"), lit(0))
    return packed(
        docs,
        origin=struct("source"),
        doc_hash=xxhash64("doc_id", text_or_empty()),
        n_tokens=size,
    )


def _bisect_exponent(
    sources: DataFrame, budget: float, mixture: MixtureConfig
) -> float:
    """The least exponent up to 1 that exceeds neither the entropy nor the repetition asked for.

    Both fall as the exponent rises, and the smallest source is the one repeated most.
    """
    flattened = F.pow("tokens", "exponent")
    entropy = log(F.sum(flattened)) - F.sum(flattened * log(flattened)) / F.sum(
        flattened
    )
    epochs = budget * F.min(flattened) / F.sum(flattened) / F.min("tokens")
    too_flat = (entropy > mixture.entropy_share * log(count("*"))) | (
        epochs > mixture.max_epochs
    )

    low, width, parts = 0.0, 1.0, 2**HALVINGS_PER_JOB
    for _ in range(BISECTION_JOBS):
        width /= parts
        steps = sources.select(
            "tokens", expr(f"explode(sequence(1, {parts - 1})) AS step")
        )
        verdicts = (
            steps.withColumn("exponent", low + col("step") * width)
            .groupBy("step")
            .agg(too_flat.alias("flat"))
        )
        low += width * max(
            (row.step for row in verdicts.collect() if row.flat), default=0
        )
    return low + width


def _with_epoch_order(rows: DataFrame, seed: int) -> DataFrame:
    """Add the ``EPOCH_ORDER`` of each row's ``epoch``: hashes that permute the blocks and shuffle each block."""
    block_rank = xxhash64(lit(seed), "origin", "epoch", pmod("doc_hash", "blocks"))
    doc_rank = xxhash64(lit(seed), "epoch", "doc_hash")
    return rows.withColumns(
        {
            "stretch": shiftright(block_rank, 52),
            "block_rank": block_rank,
            "doc_rank": doc_rank,
        }
    )


def _find_epoch_cutoffs(sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """For each source whose last epoch is partial, the place of the document that reaches its budget.

    The search narrows from stretches to the blocks of one stretch to the documents of one block,
    so no running total ever covers all the documents of a source.
    """
    partial = weights.selectExpr(
        "origin", "blocks", "full_epochs AS epoch", "budget % tokens AS owed"
    )
    rows = _with_epoch_order(
        lookup(sizes, partial.filter("owed > 0"), ["origin"]), seed
    )
    path = ["origin"]
    for key in EPOCH_SORT_KEYS:
        path.append(key)
        totals = rows.groupBy(*path, "owed").agg(F.sum("n_tokens").alias("n_tokens"))
        still_owed = col("owed") - exclusive_running_total(
            col("n_tokens"), ["origin"], [key]
        )
        crossing = totals.withColumn("owed", still_owed).filter(
            "owed BETWEEN 1 AND n_tokens"
        )
        crossing = checkpoint(crossing.drop("n_tokens"))
        rows = lookup(rows.drop("owed"), crossing, path)
    return crossing.select("origin", struct(*EPOCH_SORT_KEYS).alias("last_draw"))
