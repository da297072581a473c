"""Text-corpus operators: counting tokens, finding copies, judging, labelling
and cleaning documents before they are used as training data.

Each module holds one operator; ``jobs`` applies them to whole tables. The
operators read a table of documents with a ``text`` column and ignore columns
they do not know. Python code runs in Arrow batches inside Spark tasks.
"""
