"""Constants shared by the jobs.

The values that define how the data is read and cleaned live here together, so a caller can
override them in one place.
"""

# Text values that the export treats as missing (the pandas CSV defaults), in
# addition to null and the empty string.  Matching is exact: case-sensitive and
# untrimmed.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The six fields every published comment message carries, in message order.
MESSAGE_FIELDS = ("CommentID", "CommentText", "VideoID", "Sentiment", "Likes", "Replies")

# The three sentiment classes the models are trained on (exact, case-sensitive).
VALID_LABELS = ("Positive", "Negative", "Neutral")

TEXT_COL = "CommentText"
LABEL_COL = "Sentiment"
ID_COL = "CommentID"

# Training and batching defaults.
BATCH_SIZE = 100            # rows per count batch
MAX_BATCHES = 3             # batches the consumer keeps before it stops
N_VERSIONS = 3              # model1 .. model3
SLICE_ROWS = 500_000        # rows per disjoint slice (scheme A by count)
WINDOW = "5 minutes"        # time-batch length (scheme A by time)
WINDOW_MICROS = 5 * 60 * 1_000_000
VOCAB_SIZE = 10_000         # terms per model vocabulary
MAX_ITER = 20               # logistic-regression iterations
SEED = 42                   # balancing seed

# Topic the comments are published to.
TOPIC = "video-comments"

# Default model versions used by the scoring routes.
LABEL_MODEL = "model3"
PROBABILITY_MODEL = "model2"
KEYWORD_MODEL = "model1"
