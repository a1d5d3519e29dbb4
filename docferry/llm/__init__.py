"""Operations that turn a document corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the corpus tables of one folder. Nothing outside this
subpackage depends on it.
"""
