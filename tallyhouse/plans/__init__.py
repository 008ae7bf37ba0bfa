"""The batch jobs.

Every job takes a session and the location of the input tables, and returns its result as a
DataFrame. Jobs that publish tables also take an output location; without one they write to a
fresh place in the cluster's shared folder. Unless a job says otherwise, text is compared exactly,
repeated documents all count, and ties between parties go to the smallest name, null last.
"""
