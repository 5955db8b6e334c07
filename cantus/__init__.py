"""cantus: content-based song similarity and recommendation on Apache Spark.

The library turns a catalog of songs with lyrics into two serving artefacts and answers
"more like this" requests from them:

* flow A (``cantus.plans.training.build_neighbors``): hashed TF-IDF features, a similarity
  self-join and the ten nearest songs of each song, saved as a neighbour table;
* flow B (``cantus.plans.training.build_vectors``): vocabulary TF-IDF reduced by a
  distributed truncated SVD to one 100-dimensional unit vector per song;
* serving (``cantus.plans.serving``): stored neighbours when a song has any, otherwise a
  live cosine top ten over the latent vectors, for whole tables of requests, in batch or
  as a stream.

Every step is a DataFrame operator; see README.md for the module map.
"""

__all__ = ["config"]
