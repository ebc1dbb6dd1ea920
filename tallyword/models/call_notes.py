"""A baseline completion model that generates JSON notes from support call transcripts."""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, when

from tallyword.functions.text import terms
from tallyword.models.chat import ChatModel, Message, Options, last_user_message
from tallyword.models.summary import summaries_of
from tallyword.sources.task_files import SharedRows

_CALLER_LINE = re.compile(r"^[ \t]*customer:(.*)", re.IGNORECASE | re.MULTILINE)
_TERM = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class CallNotes(ChatModel):
    """Identifies the known product and defect mentioned in a call and extracts the caller's key sentences.

    `names` is a persisted lookup table keyed by term. Each batch of calls reads only the rows matching its terms.
    """

    names: SharedRows
    max_summary_words: int = 199

    @classmethod
    def learn(cls, calls: DataFrame) -> "CallNotes":
        """Build a model from all products and damage types logged by agents."""
        counts_df = (
            calls.unpivot([], ["product", "damage_type"], "kind", "name")
            .groupBy("kind", "name")
            .count()
        )
        tokenized_df = counts_df.withColumn("terms", array_distinct(terms("name")))
        lookup_terms = when(col("kind") == "product", F.slice("terms", 1, 1)).otherwise(
            col("terms")
        )
        return cls(
            SharedRows.of(
                tokenized_df.withColumn(
                    "term", explode(lookup_terms)
                ).sortWithinPartitions("term"),
                "names",
            )
        )

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        return self.reply_to_all([messages], options)[0]

    def reply_to_all(
        self, chats: Sequence[Sequence[Message]], options: Options
    ) -> list[str]:
        calls = [last_user_message(messages) for messages in chats]
        terms_per_call = [set(_TERM.findall(call.lower())) for call in calls]
        entries_by_term = defaultdict(list)
        for entry in self.names.matching("term", set().union(*terms_per_call)):
            entries_by_term[entry["term"]].append(entry)

        replies = []
        for call, call_terms, summary in zip(
            calls,
            terms_per_call,
            summaries_of(list(map(_extract_customer_text, calls))),
        ):
            candidates = [
                entry
                for term in call_terms & entries_by_term.keys()
                for entry in entries_by_term[term]
            ]
            notes = {
                "product_name": _match_product(call.lower(), candidates),
                "defect": _match_defect(call_terms, candidates),
                "summary": " ".join(summary.split()[: self.max_summary_words]),
            }
            replies.append(
                json.dumps(
                    {name: value for name, value in notes.items() if value},
                    ensure_ascii=False,
                )
            )
        return replies


def _match_product(lowercase_call: str, candidates: list[dict]) -> str | None:
    """Return the longest product name that appears in full in the call."""
    matches = (
        entry["name"]
        for entry in candidates
        if entry["kind"] == "product" and entry["name"].lower() in lowercase_call
    )
    return max(sorted(matches), key=len, default=None)


def _match_defect(call_terms: set[str], candidates: list[dict]) -> str | None:
    """Return the damage type with the highest fraction of its terms in the call, if over half. Break ties by frequency."""
    scored = [
        (
            -len(call_terms.intersection(entry["terms"])) / len(entry["terms"]),
            -entry["count"],
            entry["name"],
        )
        for entry in candidates
        if entry["kind"] == "damage_type"
    ]
    return min(scored)[-1] if scored and min(scored)[0] < -0.5 else None


def _extract_customer_text(call: str) -> str:
    """Return the customer's lines, falling back to the full transcript if they contain no letters."""
    customer_text = "\n".join(_CALLER_LINE.findall(call))
    return customer_text if any(map(str.isalpha, customer_text)) else call
