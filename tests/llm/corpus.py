"""Small test corpora. All words, insults, addresses and numbers in these tests are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ri to na mi su ko ya".split(),
    "bb": "sch ung ber ein lich keit zw ö".split(),
    "cc": "eau que ment oi é lle gn ç".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id key size interval _interval shard slot score raw features probability prediction toxicity
    lang_pred n_words spans edits text_id content bucket point identity _salt document rank
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "0",
    "\x00",
    "😀 漢字 İß ﬁ ▁ é",
    "x" * 3000,
]


def generate_text(seed, num_words=60, language="aa"):
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(f"{seed}{language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text, fraction, seed=0):
    """Replace the given fraction of the words in `text`, chosen at random."""
    words = text.split()
    for index in random.Random(seed).sample(
        range(len(words)), round(fraction * len(words))
    ):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame. `ids` defaults to sequential ids starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    arrays = {
        name: pa.array(data, pa.string())
        for name, data in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **arrays})).coalesce(3)


def make_embeddings(spark, vectors, labels=None, ids=None):
    """Create an embeddings DataFrame. By default, ids start at 0 and every label is 0."""
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(rows):
    return rows.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def cosine_similarity_matrix(vectors):
    """Return pairwise cosine similarities of the vectors as stored (float32), diagonal -inf."""
    matrix = np.array(vectors, np.float32).astype(float)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(
        np.eye(len(normalized), dtype=bool), -np.inf, normalized @ normalized.T
    )


def brute_force_connected_components(num_nodes, has_edge):
    """Return the minimum node id in each node's connected component. Nodes are numbered from 0."""
    components = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        low, high = sorted([components[i], components[j]])
        if low != high and has_edge(i, j):
            components = [low if root == high else root for root in components]
    return components
