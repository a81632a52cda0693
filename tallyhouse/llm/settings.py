"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import WILDCARD, MixtureConfig
from tallyhouse.llm.packing import SequenceLimits

# Public tokenizer files, relative to TOKENIZER_DIR, and their end-of-document token ids.
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 0
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 1
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# All document tokens contribute to the loss. In chats only response tokens do, and they are capped per sequence.
DOCUMENT_LIMITS = SequenceLimits(tokens=1024, segments=32, loss_tokens=1024)
CHAT_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3584)

# Known sources by domain. Unlisted sources map to "other".
DOMAINS = {
    "web": [f"src{number}" for number in range(10)],
    "edited": [f"src{number}" for number in range(10, 16)],
    "community": [f"src{number}" for number in range(16, 20)],
}
# Within a domain, English has twice the weight of any other language. Sources within a language are weighted equally.
MIXTURE = MixtureConfig(
    weights={("web",): 5, ("edited",): 3, ("community",): 2, (WILDCARD, "en"): 2},
    max_epochs=2,
)


def mixture_level_columns() -> list[Column]:
    """Return the columns for a document's domain, language and source."""
    domain_cases = (
        F.when(F.col("source").isin(sources), name) for name, sources in DOMAINS.items()
    )
    return [F.coalesce(*domain_cases, F.lit("other")), F.col("lang"), F.col("source")]
