"""Column expressions: text cleaning, phone rules, money and time formats, message templates.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation instead of a Python worker.
"""
