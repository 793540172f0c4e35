"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package.
"""

from listenlab import validation
from listenlab.session import pickle_module_by_value

pickle_module_by_value(__name__)
pickle_module_by_value(validation.__name__)
