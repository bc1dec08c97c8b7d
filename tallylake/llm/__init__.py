"""Training corpus preparation: extraction, archiving, filtering, deduplication, mixing and encoding.

Documents are rows with a ``doc_id`` (bigint) and a ``text``; pages have a ``page_id``, a ``url`` and ``html``.
Operators that return their input rows preserve all input columns, except that an added column overwrites one with
the same name. The rest of the library does not depend on this package.
"""
