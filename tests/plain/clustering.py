"""Reference clustering on the full distance matrix. Input rows must be sorted by ascending id."""

import numpy as np


def pairwise_distances(left, right, metric="euclidean"):
    if metric == "cosine":
        left_norms, right_norms = (
            np.linalg.norm(matrix, axis=1).clip(1e-300) for matrix in (left, right)
        )
        return 1 - (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    diffs = (
        np.abs(np.subtract.outer(left_col, right_col))
        for left_col, right_col in zip(left.T, right.T)
    )
    return (
        sum(diffs) if metric == "manhattan" else np.sqrt(sum(diff**2 for diff in diffs))
    )


def nearest(points, centres):
    return pairwise_distances(points, np.asarray(centres)).argmin(axis=1)


def means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return (
        (points - means(points, labels)[np.unique(labels, return_inverse=True)[1]]) ** 2
    ).sum()


def relabel_by_first_occurrence(labels):
    label_map = {}
    return np.array([label_map.setdefault(label, len(label_map)) for label in labels])


def best_kmeans(points, k, n_init=30):
    """Return the k-means labels with the lowest inertia over ``n_init`` random initializations."""
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    candidates = []
    for _ in range(n_init):
        labels, prev_labels = nearest(points, rng.permutation(unique_points)[:k]), None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = nearest(points, means(points, labels)), labels
        candidates.append(labels)
    return min(candidates, key=lambda labels: inertia(points, labels))


def warm_start_kmeans(points, centres):
    """Run k-means from ``centres`` and return the final centres and the iteration count."""
    for iteration in range(1, 301):
        labels = nearest(points, centres)
        prev_centres = centres
        centres = np.array(centres)
        centres[np.unique(labels)] = means(points, labels)
        if ((centres - prev_centres) ** 2).sum() <= 1e-4 * points.var(axis=0).mean():
            break
    return centres, iteration


def doubling_minibatch_kmeans(points, centres):
    """Return the centres after one pass in mini-batches of 1, 2, 4, ... rows."""
    centres = np.array(centres)
    labels = np.zeros(0, dtype=int)
    while len(labels) < len(points):
        labels = np.append(
            labels, nearest(points[len(labels) : 2 * len(labels) + 1], centres)
        )
        centres[np.unique(labels)] = means(points[: len(labels)], labels)
    return centres


def silhouette_samples(points, labels):
    """Return each point's silhouette coefficient, or None if undefined for these labels."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    if not 2 <= len(sizes) < len(points):
        return None
    is_member = np.eye(len(sizes), dtype=bool)[labels]
    dist_sums = pairwise_distances(points, points) @ is_member
    intra_dist = dist_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
    return (
        (sizes[labels] > 1)
        * (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist).clip(1e-300)
    )


def silhouette_score(points, labels):
    scores = silhouette_samples(points, labels)
    return None if scores is None else scores.mean()


def dbscan(points, eps, min_samples=5, metric="euclidean"):
    """Return DBSCAN labels and core point flags, expanding clusters in row order."""
    adjacency = (pairwise_distances(points, points, metric) <= eps) | np.eye(
        len(points), dtype=bool
    )
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            cluster_no, frontier = labels.max() + 1, [seed]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reached] = cluster_no
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def dbscan_predict(train_points, new, eps, min_samples=5, metric="cosine"):
    labels, is_core = dbscan(train_points, eps, min_samples, metric)
    within_eps = pairwise_distances(new, train_points[is_core], metric) <= eps
    return np.array([min(labels[is_core][mask], default=-1) for mask in within_eps])


def ward_linkage(points):
    """Return the Ward merges as (right row, left row, height, size), in merge order."""
    centres = points.astype(float)
    sizes = np.ones(len(points))
    merges = []
    heights = pairwise_distances(centres, centres)
    heights[np.tril_indices(len(points))] = np.inf
    for _ in range(len(points) - 1):
        left, right = np.unravel_index(heights.argmin(), heights.shape)
        size = sizes[left] + sizes[right]
        merges.append((int(right), int(left), float(heights[left, right]), int(size)))
        centres[left] += (centres[right] - centres[left]) * sizes[right] / size
        sizes[left], sizes[right] = size, 0
        distances = (
            np.sqrt(2 * size * sizes / (size + sizes))
            * pairwise_distances(centres[[left]], centres)[0]
        )
        distances[sizes == 0] = np.inf
        heights[:left, left], heights[left, left + 1 :] = (
            distances[:left],
            distances[left + 1 :],
        )
        heights[right, :] = heights[:, right] = np.inf
    return merges


def cut(merges, k):
    labels = np.arange(len(merges) + 1)
    for right, left, _, _ in merges[: max(0, len(labels) - k)]:
        labels[labels == right] = left
    return relabel_by_first_occurrence(labels)


def spectral_clustering(train_points, k=2, new=None):
    """Return the labels of the training points, or the predicted labels of ``new`` if given."""
    affinity = np.exp(-pairwise_distances(train_points, train_points) ** 2) - np.eye(
        len(train_points)
    )
    sqrt_degrees = np.sqrt(affinity.sum(axis=1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        affinity / np.outer(sqrt_degrees, sqrt_degrees)
    )
    embedding = eigenvectors[:, -k:] / sqrt_degrees[:, None]
    labels = relabel_by_first_occurrence(best_kmeans(embedding, k))
    if new is None:
        return labels
    new_affinity = np.exp(-pairwise_distances(new, train_points) ** 2)
    new_embedding = (
        new_affinity
        @ embedding
        / new_affinity.sum(axis=1, keepdims=True)
        / eigenvalues[-k:]
    )
    return nearest(new_embedding, means(embedding, labels))
