"""Classifiers with a common interface: ``learner.fit(df, problem)``, then ``model.score(df)``.

Decision trees and small forests use MLlib. However, MLlib keeps an entire forest on the driver,
boosts one class at a time, and has no ReLU network or nearest neighbour classifier. The other
models are therefore implemented as Spark jobs that run NumPy on the executors.
"""
