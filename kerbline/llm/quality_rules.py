"""Quality filtering by weak supervision.

Each rule votes or abstains, and rule accuracies are estimated from their agreement across the
corpus. Documents are filtered on the posterior probability of being good, so a single negative vote
is weighted rather than treated as a veto. Texts are read once, never shuffled, and processed only
with built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from kerbline.llm.text_signals import compute_text_signals
from kerbline.workspace import Workspace


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the ``compute_text_signals`` counts.

    The rule abstains if neither predicate is true.
    """

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("punctuation", "n_marks > 0.5 * n_words", "n_marks < 0.35 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule("stop_words", "n_stop_words < least(0.03 * n_words, 5)", "n_stop_words >= 8"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines >= 5",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 0.6 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
)

# Reject documents that are too short or too repetitive to be useful, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class RuleVerdicts:
    """The fitted label ``model`` and the result ``rows``, one per input row.

    Each row contains the input as the ``document`` struct, the ``compute_text_signals`` counts,
    the ``votes`` struct, ``base_failed``, ``good_probability`` and ``kept``.
    """

    model: LabelModel
    rows: DataFrame

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass the filter, unchanged."""
        return self.rows.filter("kept").select("document.*")


def evaluate_quality_rules(
    docs: DataFrame,
    workspace: Workspace,
    rules: Sequence[Rule] = RULES,
    *,
    base_failure: str = BASE_FAILURE_CONDITION,
    min_probability: float = 0.5,
    carry: Sequence[str] = ("*",),
) -> RuleVerdicts:
    """Evaluate the quality rules on the full ``text`` of every row in ``docs``.

    Null or empty texts have no words and fail the base check. Ids are ignored: rows with a null id
    and duplicate rows are evaluated normally, and every duplicate contributes to the model fit.
    The ``min_probability`` threshold is inclusive. Empty input returns no rows and the prior model.

    Args:
        base_failure: SQL predicate on the counts that rejects a document regardless of the votes.
        carry: input columns to pass through, nested in ``document`` to avoid name collisions.
    """
    signals_df = docs.select(
        F.struct(*carry).alias("document"),
        F.inline(F.array(compute_text_signals(F.col("text")))),
    )
    votes_df = workspace.materialize(signals_df).withColumn(
        "votes", F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    # Collects at most 3 ** len(rules) vote patterns, regardless of corpus size.
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )

    probability = model.posterior_column([F.col("votes")[rule.name] for rule in rules])
    scored_df = votes_df.withColumns(
        {"base_failed": F.expr(base_failure), "good_probability": probability}
    )
    passes_filter = ~F.col("base_failed") & (
        F.col("good_probability") >= min_probability
    )
    return RuleVerdicts(model, scored_df.withColumn("kept", passes_filter))
