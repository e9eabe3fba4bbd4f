"""Single-machine reference implementations for verifying the distributed features and models."""

import math
import re
from collections import Counter

import numpy as np

LANGUAGES = ["Python", "Java", "JavaScript", "C++", "Ruby", "Go", "PHP", "Other"]


def tokens(row):
    return re.findall(r"\w\w+", f"{row['title'] or ''} {row['body'] or ''}".lower())


def fit_idf(rows, max_terms=5000):
    term_freq, doc_freq = Counter(), Counter()
    for row in rows:
        term_freq.update(tokens(row))
        doc_freq.update(set(tokens(row)))
    vocab = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:max_terms]
    return {
        term: math.log((1 + len(rows)) / (1 + doc_freq[term])) + 1
        for term in sorted(vocab)
    }


class DesignMatrix:
    """A sparse design matrix in COO format. The last column is the intercept."""

    def __init__(self, rows, idf, languages=LANGUAGES):
        self.features = [("term", term) for term in idf]
        self.features += [("language", name) for name in languages] + [
            ("intercept", "")
        ]
        self.height = len(rows)
        feature_index = {feature: i for i, feature in enumerate(self.features)}
        entries = []
        for i, row in enumerate(rows):
            tfidf = {
                term: n * idf[term]
                for term, n in Counter(tokens(row)).items()
                if term in idf
            }
            norm = math.hypot(*tfidf.values())
            entries += [
                (i, feature_index["term", term], value / norm)
                for term, value in tfidf.items()
            ]
            if row["language"] in languages:
                entries.append((i, feature_index["language", row["language"]], 1.0))
            entries.append((i, feature_index["intercept", ""], 1.0))
        self.rows, self.columns, self.values = map(np.array, zip(*entries, strict=True))
        self.penalised = np.array([[kind != "intercept"] for kind, _ in self.features])

    def times(self, weights):
        return _sum_by(
            self.rows, self.values[:, None] * weights[self.columns], self.height
        )

    def transposed_times(self, values):
        return _sum_by(
            self.columns, self.values[:, None] * values[self.rows], len(self.features)
        )


class ReferenceLogisticRegression:
    """L2-regularised multinomial logistic regression, solved to convergence by Newton's method."""

    def __init__(self, rows, idf, languages=LANGUAGES, c=1.0):
        self.idf = idf
        self.languages = languages
        self.c = c
        self.design = DesignMatrix(rows, idf, languages)
        self.classes = sorted({row["duration_class"] for row in rows})
        self.truth = np.array(
            [[row["duration_class"] == k for k in self.classes] for row in rows]
        )
        self.weights = np.zeros((len(self.design.features), len(self.classes)))
        for _ in range(100):
            if self._newton_step() < 1e-5:
                return
        raise AssertionError("Newton's method did not converge")

    def objective(self, weights):
        probs = softmax(self.design.times(weights))
        penalty = ((weights * self.design.penalised) ** 2).sum() / 2
        return -self.c * np.log(probs[self.truth]).sum() + penalty

    def probabilities(self, rows):
        probs = np.zeros((len(rows), 5))
        logits = DesignMatrix(rows, self.idf, self.languages).times(self.weights)
        probs[:, np.array(self.classes) - 1] = softmax(logits)
        return probs

    def log_loss(self, rows):
        labels = [row["duration_class"] - 1 for row in rows]
        true_class_probs = self.probabilities(rows)[range(len(rows)), labels]
        return -np.log(np.maximum(true_class_probs, 2.0**-52)).mean()

    def _newton_step(self):
        design = self.design
        probs = softmax(design.times(self.weights))
        gradient = self.c * design.transposed_times(probs - self.truth)
        gradient += self.weights * design.penalised

        def hessian_vector_product(direction):
            delta = design.times(direction)
            delta = probs * (delta - (probs * delta).sum(axis=1, keepdims=True))
            return (
                self.c * design.transposed_times(delta) + direction * design.penalised
            )

        step = conjugate_gradients(hessian_vector_product, gradient, 1e-4)
        while self.objective(self.weights - step) > self.objective(self.weights) + 1e-8:
            step /= 2
        self.weights -= step
        return np.abs(gradient).max()


def predict_ridge(train_rows, targets, test_rows):
    idf = fit_idf(train_rows)
    design = DesignMatrix(train_rows, idf)
    weights = conjugate_gradients(
        lambda w: design.transposed_times(design.times(w)) + w * design.penalised,
        design.transposed_times(np.array(targets)[:, None]),
        1e-10,
    )
    return DesignMatrix(test_rows, idf).times(weights)[:, 0]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def conjugate_gradients(matvec, rhs, tolerance):
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (squared_norm := (residual**2).sum()) > max(
        tolerance**2 * (rhs**2).sum(), 1e-22
    ):
        product = matvec(direction)
        step_size = squared_norm / (direction * product).sum()
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual**2).sum() / squared_norm * direction
    return solution


def _sum_by(group_ids, values, num_groups):
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )
