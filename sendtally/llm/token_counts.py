"""Count tokens with a unigram vocabulary, in a single pass without a shuffle."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, when

from sendtally.llm.batches import (
    Batches,
    slice_batches,
    map_batches,
    segment_sums,
    split_before_delimiters,
)
from sendtally.llm.frames import doc_id, text_or_empty
from sendtally.llm.unigram_trie import UnigramModel


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_tokens`` and ``log_prob`` of its best segmentation.

    ``scores`` maps pieces to log-probabilities. As in SentencePiece, a space is prepended to the text;
    nothing else is normalised. A space can only start a piece, so texts are split before spaces
    into pre-tokens, and each slice of a partition segments its distinct pre-tokens with a shared trie.

    A null or empty text has 0 tokens. Ids are passed through, so duplicate rows give duplicate results.
    Runtime is linear in the length of a text and of its longest word. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(UnigramModel(scores))

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pre_tokens, offsets = split_before_delimiters(batch["text"], b" ")
            segmented = broadcast_model.value.segment(
                pre_tokens.dictionary.to_numpy(zero_copy_only=False)
            )
            indices = pre_tokens.indices.to_numpy().astype(np.intp)
            sums = [
                segment_sums(values[indices], offsets)
                for values in (segmented.n_tokens, segmented.log_prob)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *sums], ["doc_id", "n_tokens", "log_prob"]
            )

    prefixed_text = when(text_or_empty() == "", "").otherwise(
        concat(lit(" "), text_or_empty())
    )
    texts = docs.select(doc_id(), prefixed_text.alias("text"))
    return map_batches(
        texts, count_partition, "doc_id long, n_tokens long, log_prob double"
    )
