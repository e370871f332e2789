"""Reusable DataFrame transformations, grouped by domain.

* ``logs`` - traffic and access log parsing, rejects, totals.
* ``text`` - tokens, word counts, vocabulary, caller-chosen line mappers.
* ``streaks`` - valid login days, runs of consecutive days.
* ``relational`` - projections, filters, joins and general aggregates.
* ``scores`` - the exam-score questions.
* ``ranking`` - top-n, per-group top-n, sorts, first and last values.
* ``positional`` - gap-free positions, zips, line batches, partition tags, samples, list mapping.
* ``skew`` - salted counts, key partitioning, bucketed joins.
* ``bloom`` - Bloom filter build and probe.
* ``cells`` - wide-column cell tables.
* ``files`` - file-listing statistics.
* ``extend`` - per-task transforms, named SQL functions, grouped Python functions, SQL over views.
"""
