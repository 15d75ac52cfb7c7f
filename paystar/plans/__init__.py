"""Plans: the pipeline's jobs as compositions of operators.

``ingest``   export rows -> audited, cleaned staging rows
``star``     staging rows -> four dimensions and the payment fact
``quality``  checks of staging and the loaded star
``reports``  surgeon leaderboard and monthly trend
``measures`` dashboard measures: growth, mix, quota, share, ranks, gold table
``pages``    the data behind each dashboard page
``refresh``  the whole scheduled refresh, step by step
"""
