"""Operators: functions from DataFrames of the seven-table model to result DataFrames."""
