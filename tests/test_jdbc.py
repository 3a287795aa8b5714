"""The JDBC target's publishing steps, driven through a recording stand-in connection (no database)."""

import pytest

from landfall.sinks.jdbc import quote_table


class FakeStatement:
    def __init__(self, log, fail_on):
        self.log, self.fail_on = log, fail_on

    def executeUpdate(self, sql):
        self.log.append(("exec", sql))
        if self.fail_on and self.fail_on in sql:
            raise RuntimeError("made-up database error")
        return 1

    def close(self):
        self.log.append(("close-statement",))


class FakeConnection:
    def __init__(self, log, fail_on=None):
        self.log, self.fail_on = log, fail_on

    def setAutoCommit(self, flag):
        self.log.append(("autocommit", flag))

    def createStatement(self):
        return FakeStatement(self.log, self.fail_on)

    def commit(self):
        self.log.append(("commit",))

    def rollback(self):
        self.log.append(("rollback",))

    def close(self):
        self.log.append(("close",))


def test_identifiers_are_quoted():
    assert quote_table('public.odd"name') == '"public"."odd""name"'
