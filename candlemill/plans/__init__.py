"""The batch jobs: each reads input tables, applies operators, writes its outputs and returns its result.

A job is a function of a session and ``data_dir``, the folder of the input tables. One that writes also takes a
:class:`~candlemill.workspace.Workspace`, and makes a scratch one if it is given none. All other parameters are
keywords with defaults. The folder ``sql`` states most results a second time, in plain SQL, for the tests.
"""
