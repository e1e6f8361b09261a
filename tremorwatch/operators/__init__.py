"""DataFrame-to-DataFrame operators. Nothing here reads or writes a table.

``crowds``, ``ordered``, ``sessions``, ``first_arrival``, ``quantiles``, ``components`` and
``json_objects`` are generic; the other modules use them to implement the sensor network's rules.
"""
