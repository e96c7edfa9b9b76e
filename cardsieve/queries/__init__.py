"""Every job and report as a function of a session and a data folder.

The data folder is only read. Jobs that store tables run against a scratch copy in the cluster's
checkpoint folder; call ``cardsieve.plans`` or ``cardsieve.streaming`` to run them on real outputs.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, written without
regard for scale. The tests compare the two.
"""
