"""Tokens and keywords, exactly as the models see words.

Tokens are the lower-cased text split at each ASCII white-space character
(MLlib ``Tokenizer``): trailing white space yields nothing, leading or repeated
white space yields empty tokens, white-space-only text yields no tokens and
the empty text one empty token.  Keywords are the tokens that are not English
stop words, ignoring case, in order, with duplicates and empty tokens kept
(MLlib ``StopWordsRemover``).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (181 words, in its own order).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've",
    "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't",
    "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)


def tokenizer(text_col: str, out: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol=out)


def stop_word_remover(tokens_col: str, out: str = "filtered",
                      stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> StopWordsRemover:
    return StopWordsRemover(inputCol=tokens_col, outputCol=out, stopWords=list(stop_words),
                            caseSensitive=False)


def tokenize(df: DataFrame, text_col: str, out: str = "tokens") -> DataFrame:
    """Add ``out``, the tokens of ``text_col``; null text gives null tokens."""
    tmp = f"__{out}_text"
    safe = df.withColumn(tmp, F.coalesce(F.col(text_col), F.lit("")))
    tok = tokenizer(tmp, out).transform(safe)
    return tok.withColumn(out, F.when(F.col(text_col).isNotNull(), F.col(out))).drop(tmp)


def remove_stop_words(df: DataFrame, tokens_col: str, out: str = "filtered",
                      stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Add ``out``, the tokens of ``tokens_col`` that are not stop words."""
    tmp = f"__{out}_tokens"
    safe = df.withColumn(tmp, F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    rem = stop_word_remover(tmp, out, stop_words).transform(safe)
    return rem.withColumn(out, F.when(F.col(tokens_col).isNotNull(), F.col(out))).drop(tmp)


def keywords(df: DataFrame, text_col: str, out: str = "filtered_tokens") -> DataFrame:
    """Add ``out``, the non-stop-word tokens of ``text_col``."""
    tok = f"__{out}_words"
    return remove_stop_words(tokenize(df, text_col, tok), tok, out).drop(tok)
