"""The study's questions, by topic.

Each is a function of a session and a data folder that returns a DataFrame and stores nothing.
"""
