"""Text preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- every row produces a result, even duplicates and null ids, and empty input yields empty output;
- texts are never truncated;
- other columns pass through, but an output column overwrites an input column of the same name.

No other part of the library imports this package.
"""

from settlecast.models.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
