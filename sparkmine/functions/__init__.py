"""Column expressions shared by the operators; all run inside the JVM."""
from sparkmine.functions.vectors import dot, squared_distance

__all__ = [ "dot", "squared_distance"]
