"""Naive, single-process reference implementations of the jobs. They use lists and share no code with the library."""

import hashlib
import json
import re
import struct
from collections import Counter
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

import numpy as np
import pyarrow.parquet as pq

LOW_32_BITS = 0xFFFFFFFF


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def stop_words(data_dir):
    return {row["word"].lower() for row in table(data_dir, "stop_words")}


def corpus(data_dir):
    """Return (tweet_id, sentiment, tweet) for every valid row in both sources."""
    label_map = {0: 0, 1: 1, 2: 1, "positive": 0, "0": 0, "1": 1, "2": 1}
    rows = [
        (row["tweet_id"], row["tweet_class"], row["tweet"])
        for row in table(data_dir, "labeled_tweets")
    ]
    rows += [
        (None, row["sentiment"], row["text"])
        for row in table(data_dir, "sentiment_tweets")
    ]
    return [
        (tweet_id, label_map[label], text)
        for tweet_id, label, text in rows
        if label in label_map and text is not None
    ]


def md5_hash32(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def filter_by_hash_buckets(rows, buckets):
    """Return the corpus rows whose text hash modulo 10 is in ``buckets``."""
    return [row for row in rows if md5_hash32(row[2]) % 10 in buckets]


def tokens(text):
    parts = re.split("[ \t\n\v\f\r]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def terms(text, stopwords):
    return [token for token in tokens(text) if token not in stopwords]


@cache
def bucket(term, width=10_000):
    """Return the term's signed MurmurHash3 (x86, 32-bit, seed 42) modulo ``width``."""

    def rotate_left(value, bits):
        value &= LOW_32_BITS
        return (value << bits | value >> (32 - bits)) & LOW_32_BITS

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & LOW_32_BITS
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & LOW_32_BITS
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & LOW_32_BITS
    state = (state ^ state >> 13) * 0xC2B2AE35 & LOW_32_BITS
    return struct.unpack("i", struct.pack("I", state ^ state >> 16))[0] % width


def latest_model_margins(data_dir, texts):
    """Compute each text's margin using the saved model with the highest version."""
    model = max(table(data_dir, "saved_models"), key=lambda row: row["model_version"])
    weight_rows = [
        row
        for row in table(data_dir, "model_weights")
        if row["model_version"] == model["model_version"]
    ]
    weights = {row["bucket_no"]: row["idf"] * row["coefficient"] for row in weight_rows}
    stopwords = stop_words(data_dir)
    sums = [
        sum(weights.get(bucket(term), 0) for term in terms(text, stopwords))
        for text in texts
    ]
    return np.array(sums) + model["intercept"]


def decode(payload):
    """Parse a payload into (id, text, sentiment, sent_at), or return the rejection reason if it is invalid."""
    if not payload:
        return "empty"
    try:
        message = json.loads(payload.decode(), parse_constant=int)
    except UnicodeDecodeError:
        return "bad_encoding"
    except ValueError:
        return "bad_json"
    if not isinstance(message, dict):
        return "bad_json"
    message_id, text, label, timestamp = map(
        message.get, ("ID", "text", "sentiment", "timestamp")
    )
    if not isinstance(text, str):
        return "no_text"
    message_id = str(message_id) if type(message_id) in (int, str) else None
    return (
        message_id,
        text,
        label if type(label) is int and label in (0, 1) else None,
        _parse_send_time(timestamp),
    )


def _parse_send_time(timestamp):
    try:
        parsed = datetime.fromisoformat(timestamp)
    except (TypeError, ValueError):
        return None
    return (
        parsed
        if parsed.replace(tzinfo=None).isoformat(" ", "seconds") == timestamp
        else None
    )


def messages(data_dir):
    """Return the valid records with their decoded fields, append date and margin from the latest model."""
    decoded = [
        (row, decode(row["payload"])) for row in table(data_dir, "topic_messages")
    ]
    valid = [
        {
            **row,
            **dict(zip(("id", "text", "sentiment", "sent_at"), fields)),
            "day": row["appended_at"].date(),
        }
        for row, fields in decoded
        if isinstance(fields, tuple)
    ]
    margins = latest_model_margins(data_dir, [message["text"] for message in valid])
    return [{**message, "margin": margin} for message, margin in zip(valid, margins)]


def roc_auc(margins, labels):
    margins = np.round(margins, 6)
    labels = np.array(labels)
    toxic = margins[labels == 1]
    clean = margins[labels == 0]
    if not (len(toxic) and len(clean)):
        return None
    return float(
        np.mean([np.mean((margin > clean) + (margin == clean) / 2) for margin in toxic])
    )


def log_loss(margins, labels):
    return float(np.mean(np.logaddexp(0, margins * (1 - 2 * np.array(labels)))))


@dataclass
class SparseFeatureMatrix:
    """A sparse feature matrix in COO format. Weight vectors hold ``width`` coefficients followed by the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of_terms(cls, texts, stopwords, width=10_000):
        counts = Counter(
            (row, bucket(term, width))
            for row, text in enumerate(texts)
            for term in terms(text, stopwords)
        )
        rows, columns = np.array(list(counts)).T
        return cls(
            rows, columns, np.array(list(counts.values()), float), len(texts), width
        )

    def idf(self):
        return np.log(
            (self.height + 1) / (np.bincount(self.columns, minlength=self.width) + 1)
        )

    def scaled(self, factors):
        return replace(self, values=self.values * factors[self.columns])

    def margins(self, weights):
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.height)
            + weights[-1]
        )

    def column_means(self, factors):
        sums = np.bincount(self.columns, self.values * factors[self.rows], self.width)
        return np.append(sums, factors.sum()) / self.height


def fit_logistic_regression(features, labels, penalty=0.0, max_iter=40):
    """Minimise the L2-regularised mean logistic loss with Newton's method and return (weights, objective value)."""
    labels, ridge = np.array(labels), np.append(np.full(features.width, penalty), 0)

    def objective(weights):
        return (
            log_loss(features.margins(weights), labels) + (ridge * weights**2).sum() / 2
        )

    weights = np.zeros(features.width + 1)
    for _ in range(max_iter):
        probability = (1 + np.tanh(features.margins(weights) / 2)) / 2
        gradient = features.column_means(probability - labels) + ridge * weights
        if np.abs(gradient).max() < 1e-10:
            break
        damping = np.abs(gradient).max() / 10
        step = _newton_step(
            features, probability * (1 - probability), ridge + damping, gradient
        )
        while objective(weights - step) > objective(weights):
            step /= 2
        weights = weights - step
    return weights, objective(weights)


def _newton_step(features, curvature, ridge, gradient):
    """Solve for the Newton step using Jacobi-preconditioned conjugate gradients, without materialising the Hessian."""
    diagonal = (
        replace(features, values=features.values**2).column_means(curvature) + ridge
    )
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    for _ in range(100):
        hessian_product = (
            features.column_means(curvature * features.margins(direction))
            + ridge * direction
        )
        residual_norm_sq = (residual**2 / diagonal).sum()
        step_size = residual_norm_sq / (direction * hessian_product).sum()
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        if (residual**2).sum() < 1e-6 * (gradient**2).sum():
            break
        direction = (
            residual / diagonal
            + (residual**2 / diagonal).sum() / residual_norm_sq * direction
        )
    return step
