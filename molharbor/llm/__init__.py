"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""

from molharbor.llm.embedding_dedup import JoinLayout, embedding_groups
from molharbor.llm.katz import KatzModel, score_documents, train_katz
from molharbor.llm.language import (
    LanguageModel,
    LanguageTraining,
    identify_languages,
    train_language_model,
)
from molharbor.llm.licenses import Chaining, scan_licenses
from molharbor.llm.mixing import Mixture, mix_sources, source_rates, with_copies
from molharbor.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_documents,
    pack_examples,
)
from molharbor.llm.search import build_index, top_k
from molharbor.llm.simhash import drop_simhash_duplicates, simhash_groups
from molharbor.llm.substrings import remove_repeats
from molharbor.llm.tokenizing import conversation_examples
from molharbor.llm.urls import judge_urls, url_rules
from molharbor.session import register_pickle_by_value

register_pickle_by_value(__name__)

__all__ = [
    "Chaining",
    "JoinLayout",
    "KatzModel",
    "LanguageModel",
    "LanguageTraining",
    "Mixture",
    "SequenceLimits",
    "assemble_sequences",
    "build_index",
    "conversation_examples",
    "drop_simhash_duplicates",
    "embedding_groups",
    "identify_languages",
    "judge_urls",
    "mix_sources",
    "pack_documents",
    "pack_examples",
    "remove_repeats",
    "scan_licenses",
    "score_documents",
    "simhash_groups",
    "source_rates",
    "top_k",
    "train_katz",
    "train_language_model",
    "url_rules",
    "with_copies",
]
