"""A small made-up lyrics corpus whose genres use separate vocabularies."""

import random

VOCAB = {
    "pop": ["baby", "dance", "love", "party", "tonight", "heart", "shine"],
    "rock": ["guitar", "loud", "road", "fire", "thunder", "wild", "steel"],
    "jazz": ["blue", "night", "smoke", "swing", "saxophone", "moon", "velvet"],
}


def made_up_corpus(spark, n=150, seed=5):
    rng = random.Random(seed)
    labels = list(VOCAB)
    rows = []
    for i in range(n):
        g = labels[i % 3]
        words = [rng.choice(VOCAB[g]) for _ in range(rng.randint(5, 15))]
        lines = [" ".join(words[k:k + 4]) for k in range(0, len(words), 4)]
        rows.append((i, i, "\n".join(lines), g, float(labels.index(g)), "test" if i % 5 == 0 else "train"))
    schema = "row_id bigint, song_id bigint, lyrics string, genre string, label double, split string"
    return spark.createDataFrame(rows, schema), labels
